"""Locations repeated in the wide tables, checked against a brute-force build.

The brute force lists every copy one by one: a location's panel rows on a
date are the product of its confirmed, dead and recovered copies, in the
order the panel documents (variants ordered by content, copies of one
variant adjacent), and each row's previous row is the one before it in
(date, copy) order. The Spark plan instead collapses identical copies and
repeats the rows; both must give the same multiset of rows.
"""

import math
from collections import Counter

import pytest

from cumulus.plans import panel

DAYS = ["d_2020_03_01", "d_2020_03_02", "d_2020_03_03", "d_2020_03_04"]
SCHEMA = ("province_state string, country_region string, lat double, long double, "
          + ", ".join(f"{d} bigint" for d in DAYS))

# (subregion, country, lat, long, series); invented rows with repeats, conflicts,
# NULL counts, a NULL subregion and locations missing from the other tables.
CONFIRMED = (
    [("", "Arno", 1.0, 2.0, [1, 2, 3, 5])] * 3
    + [("x", "Brisa", 3.0, 4.0, [0, 5, 5, 6]),
       ("x", "Brisa", 3.0, 4.0, [1, 1, None, 2]),
       ("x", "Brisa", 3.0, 4.0, [0, 5, 5, 6]),
       ("x", "Brisa", 9.0, 4.0, [0, 5, 5, 6]),
       (None, "Cora", 5.0, 6.0, [None, 0, 0, 4]),
       ("", "Duna", 7.0, 8.0, [2, 2, 1, 0])]
)
DEAD = (
    [("", "Arno", 1.0, 2.0, [0, 0, 1, 1])] * 2
    + [("x", "Brisa", 0.0, 0.0, [0, 1, 1, 1]),
       ("x", "Brisa", 0.0, 0.0, [0, 0, 2, 0]),
       ("", "Cora", 5.0, 6.0, [0, 0, 0, 1])]
)
RECOVERED = (
    [("", "Arno", 1.0, 2.0, [0, 1, 1, 2])]
    + [("", "Arno", 1.0, 2.0, [0, 0, 0, 0])] * 2
    + [(None, "Cora", 5.0, 6.0, [1, 1, 1, None]),
       ("", "Cora", 5.0, 6.0, [1, 1, 1, None])]
)


def _frame(spark, rows):
    return spark.createDataFrame([(s, c, la, lo, *v) for s, c, la, lo, v in rows], SCHEMA)


def _content_key(key):
    """Coordinates, then which values are NULL, then the values (NULL as 0)."""
    coords = key[2] or ()
    values = key[3]
    return (coords, tuple(v is None for v in values), tuple(v or 0 for v in values))


def _ordered_copies(rows, with_coordinates):
    """Copies grouped by variant, variants ordered by content."""
    count = Counter()
    for s, c, la, lo, v in rows:
        count[(c, s or "", (la, lo) if with_coordinates else None, tuple(v))] += 1
    out = {}
    for key in sorted(count, key=_content_key):
        out.setdefault((key[0], key[1]), []).extend([key] * count[key])
    return out


def _minus(x, p):
    return None if x is None or p is None else x - p


def _growth(x, p):
    if x is None or p is None:
        return None
    if p == 0:
        return math.nan if x == 0 else math.copysign(math.inf, x)
    return 100 * (x / p - 1)


def _pct(part, base):
    if base is None:
        return None
    if base <= 0:
        return 0.0
    return None if part is None else 100 * part / base


def brute_force_panel():
    conf = _ordered_copies(CONFIRMED, True)
    dead = _ordered_copies(DEAD, False)
    reco = _ordered_copies(RECOVERED, False)
    out = []
    for loc, c_copies in conf.items():
        product = [(c, d, r) for c in c_copies for d in dead.get(loc, [None])
                   for r in reco.get(loc, [None])]
        prev = None
        for k, day in enumerate(DAYS):
            date = f"{day[2:6]}-{day[7:9]}-{day[10:12]}"
            for c, d, r in product:
                cur = (c[3][k], d[3][k] if d else None, r[3][k] if r else None)
                if prev is None:
                    changes, growth = (None,) * 3, (None,) * 3
                else:
                    changes = tuple(_minus(x, p) for x, p in zip(cur, prev))
                    growth = tuple(_growth(x, p) for x, p in zip(cur, prev))
                out.append((loc[0], loc[1], date, *c[2], *cur, *changes, *growth,
                            _pct(cur[1], cur[0]), _pct(cur[2], cur[0])))
                prev = cur
    return out


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    return v


def _spark_rows(spark):
    wides = {"confirmed": _frame(spark, CONFIRMED), "dead": _frame(spark, DEAD),
             "recovered": _frame(spark, RECOVERED)}
    return panel.enriched_panel(wides).collect(), panel.merged_panel(wides).collect()


@pytest.mark.parametrize("chunk", [4096, 2])
def test_repeated_locations_match_brute_force(spark, monkeypatch, chunk):
    # A chunk of 2 sends every group of three or more copies through the spread path.
    monkeypatch.setattr(panel, "COPY_CHUNK", chunk)
    enriched, merged = _spark_rows(spark)
    want = Counter(tuple(_norm(v) for v in r) for r in brute_force_panel())
    got = Counter(tuple(_norm(str(v) if i == 2 else v) for i, v in enumerate(r)) for r in enriched)
    assert got == want
    merged_want = Counter(r[:8] for r in want.elements())
    merged_got = Counter(tuple(_norm(str(v) if i == 2 else v) for i, v in enumerate(r))
                         for r in merged)
    assert merged_got == merged_want


def test_positions_and_means_with_many_copies(spark):
    """sorted_panel numbers 1..n without gaps when rows repeat, also when a
    large group of identical rows is spread over tasks; rolling means of an
    unrepeated location are unaffected by its repeated neighbours."""
    from pyspark.sql import functions as F

    from cumulus.operators.selection import number_rows
    from cumulus.operators.reshape import repeat_rows
    from cumulus.plans import reports

    wides = {"confirmed": _frame(spark, CONFIRMED), "dead": _frame(spark, DEAD),
             "recovered": _frame(spark, RECOVERED)}
    p = panel.enriched_panel(wides).cache()
    n = p.count()
    positions = sorted(r.position for r in reports.sorted_panel(p).collect())
    assert positions == list(range(1, n + 1))

    # A group of 9 identical rows cut into chunks of 2 keeps every copy and index.
    df = spark.createDataFrame([("a", 9), ("b", 1), ("c", 2)], "k string, n long")
    got = sorted((r.k, r.i) for r in repeat_rows(df, "n", chunk=2, spread_by=["k"],
                                                   index="i").collect())
    assert got == [("a", i) for i in range(9)] + [("b", 0)] + [("c", 0), ("c", 1)]

    # Weighted numbering equals numbering of the expanded rows.
    rows = spark.createDataFrame([("x", "", 1, 3), ("x", "", 2, 1), ("y", "", 1, 2)],
                                 "c string, s string, d int, w long")
    numbered = number_rows(rows, [("c", "asc"), ("s", "asc"), ("d", "asc")], "pos", weight="w")
    assert sorted((r.c, r.d, r.pos) for r in numbered.collect()) == [
        ("x", 1, 1), ("x", 2, 4), ("y", 1, 5)]

    means = reports.location_rolling_means(p, 2).where(F.col("country") == "Duna")
    got = [r.new_confirmed_rollmean_2 for r in means.orderBy("date").collect()]
    assert got == [None, None, -0.5, -1.0]
    p.unpersist()


def test_day_missing_from_another_table_matches_nothing_there(spark):
    ids = "province_state string, country_region string, lat double, long double"
    confirmed = spark.createDataFrame([("", "Velia", 1.0, 2.0, 5, 6)],
                                      ids + ", d_2020_01_01 long, d_2020_01_02 long")
    dead = spark.createDataFrame([("", "Velia", 1.0, 2.0, 1), ("", "Velia", 1.0, 2.0, 2)],
                                 ids + ", d_2020_01_01 long")
    for lacking in (("dead",), ("recovered",), ("dead", "recovered")):
        wides = {"confirmed": confirmed,
                 "dead": dead if "dead" in lacking else confirmed,
                 "recovered": dead if "recovered" in lacking else confirmed}
        rows = panel.merged_panel(wides).groupBy("date").count().orderBy("date").collect()
        # Two rows match on the first day for each table that lacks the second one.
        assert [r["count"] for r in rows] == [2 ** len(lacking), 1]


@pytest.mark.parametrize("build", [panel.enriched_panel, panel.merged_panel])
def test_wide_tables_are_not_broadcast(spark, tmp_path, capsys, build):
    """Even tables under the broadcast threshold: Spark underestimates rows that hold a series."""
    wides = {}
    for m, rows in (("confirmed", CONFIRMED), ("dead", DEAD), ("recovered", RECOVERED)):
        _frame(spark, rows).write.parquet(f"{tmp_path}/{m}")
        wides[m] = spark.read.parquet(f"{tmp_path}/{m}")
    build(wides).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
