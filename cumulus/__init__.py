"""cumulus: analytics on panels of cumulative counters, built on Spark.

Wide tables of cumulative counts (one row per location, one column per day)
are reshaped into a location-by-day panel, enriched with daily changes,
growth rates and outcome ratios, and analysed with rollups, profiles, audits,
leaderboards and smoothed trends. Everything is a function from DataFrames
to DataFrames built from Spark's own expressions.
"""

__version__ = "0.1.0"
