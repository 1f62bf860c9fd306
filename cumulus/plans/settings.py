"""Countries and limits bound to the standard report set.

The analyses in ``cumulus.plans.reports`` take these as arguments; the job
functions in ``cumulus.plans.jobs`` use the values below. Edit them (or call
the analyses directly) to report on other countries.
"""

# Country followed in the daily report, daily series and trend lines.
FOCUS_COUNTRY = "Marendia"
# Number of latest days in the daily country report.
REPORT_DAYS = 15
# Country left out of the worst-days ranking (the largest reporter).
WORST_DAYS_EXCLUDED = "Veltoria"
# Country left out of the world series.
WORLD_EXCLUDED = "Quellan"
# Country compared against all others together.
COHORT_COUNTRY = "Veltoria"
# Country and calendar month of the month drill-down.
DRILLDOWN_COUNTRY = "Sundmark"
DRILLDOWN_MONTH = 4
# Countries of the watchlist snapshot, exact text.
WATCHLIST = (
    "Veltoria", "Marendia", "Quellan", "Sundmark", "Ostrelia", "Kavarro", "Tiberra",
    "Norvask", "Ærøvik", "São Velmar", "Kestrel, Republic of", "Dunhallow", "Ysmir",
)
# Countries whose confirmed and death curves are compared, exact text.
COMPARISON = ("Veltoria", "Quellan", "Tiberra", "Sundmark", "Norvask", "Marendia", "Kavarro")
# Length of leaderboards, of bar charts and of the worst-days list.
LEADERBOARD_SIZE = 25
BAR_COUNT = 15
# Rank cuts of the small-multiple country sets, and the rolling window.
SMALL_SET = 12
LARGE_SET = 20
ROLLING_DAYS = 7
# Half-width, in days, of the local-regression trend window.
TREND_BANDWIDTH_DAYS = 14
# Groups of countries with curves of like shape, as many as there are status labels.
CURVE_GROUPS = 3
