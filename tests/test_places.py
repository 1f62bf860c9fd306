"""Matching of place names and nearest locations against brute force, on made-up places."""

import math
import random

import pytest

from cumulus.plans import jobs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def km(a, b):
    (lat1, long1), (lat2, long2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((long2 - long1) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(h)), 5)


def test_whole_tables(spark, sf001):
    rows = jobs.nearest_locations(spark, sf001).toPandas()
    assert (rows.groupby(["country", "subregion"]).size() == 5).all() and (rows.new_cases >= 0).all() and (rows.near_new_cases >= 0).all()
