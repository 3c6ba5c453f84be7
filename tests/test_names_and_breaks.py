"""Misspelt names and series breaks against plain searches over all choices."""

from __future__ import annotations

import itertools
import random
import unicodedata

import numpy as np
import pytest

from statmart import jobs
from statmart.operators import breaks, names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def nearest(rows):
    form = lambda n: unicodedata.normalize("NFKC", n).strip()
    official = sorted({form(n) for n, o in rows if o and n is not None})
    found = set()
    for name in {n for n, o in rows if not o and n is not None}:
        d, match = min(((distance(form(name), o), o) for o in official if abs(len(o) - len(form(name))) <= 2), default=(9, None))
        found.add((name, match, d) if d <= 2 else (name, None, None))
    return found


def test_names_match_a_search_of_all_official_names(spark):
    rng = random.Random(2)
    # Made-up names over few characters, so that many are near each other.
    rows = [("".join(rng.choices("ab業🙂", k=rng.choice([0, 1, 2, 3, 5, 13, 15, 30]))), rng.choice([True, False, None])) for _ in range(300)]
    long = "通信業" * 12
    rows += [(None, True), (None, False), (long, True), ("xx" + long, False), (long[:-2] + "ＡＢ　", False), ("ａb", None), ("ab ", None)]
    got = [tuple(r) for r in names.match_misspelt_names(spark.createDataFrame(rows, "name string, official boolean")).collect()]
    assert len(got) == len(set(got)) and set(got) == nearest(rows)


def test_names_of_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [(r.name, r.official) for r in spark.read.parquet(f"{folder}/industry_names.parquet").select("name", "official").collect()]
        assert {tuple(r) for r in jobs.match_misspelt_labels(spark, folder).collect()} == nearest(rows)


def cheapest(t, y):
    """The segmentation with the lowest cost, by trying all with up to three cuts."""
    usual = np.median(np.abs(np.diff(y)))

    def cost(cuts):
        bounds = [0, *cuts, len(y)]
        fits = (np.polyfit(t[a:b], y[a:b], 1, full=True)[1].sum() for a, b in zip(bounds, bounds[1:]))
        return sum(fits) + 10 * usual**2 * np.log(len(y)) * len(cuts)

    places = range(12, len(y) - 11)
    options = [c for k in range(3) for c in itertools.combinations(places, k) if all(b - a >= 12 for a, b in zip(c, c[1:]))]
    return list(min(options, key=lambda c: (round(cost(c), 9), len(c), c)))


@pytest.mark.parametrize("seed", range(6))
def test_breaks_are_the_cheapest_cuts(seed):
    rng = np.random.default_rng(seed)
    t = np.sort(rng.choice(60, 46, replace=False)).astype(float)
    y = 10 + 0.01 * t + (t > 20) * rng.choice([0, 1.0, -0.5]) + np.maximum(t - 40, 0) * rng.choice([0, 0.1]) + rng.normal(0, 0.05, 46)
    assert breaks.find_breaks(t, y) == cheapest(t, y)


def test_break_months_and_jumps(spark):
    schema = "survey_id long, area_code string, industry_code string, month date, value long"
    months = [f"{2010 + m // 12}-{m % 12 + 1:02d}-01" for m in range(48)]
    # Made-up series: one doubles in 2012, one stays the same, one is short.
    rows = [(1, "00000", "37", m, (1000 + i % 3) * (2 if i >= 24 else 1)) for i, m in enumerate(months)]
    rows += [(1, "00000", "38", m, 5) for m in months] + [(1, "00000", "39", m, 7 + i % 2) for i, m in enumerate(months[:23])]
    rows += [(1, "00000", "40", months[0], None), (1, "00000", "40", months[1], -3), rows[0]]
    frame = spark.createDataFrame(rows, schema.replace("month date", "month string")).selectExpr(
        "survey_id", "area_code", "industry_code", "date(month) AS month", "value")
    found = breaks.series_breaks(frame).collect()
    assert [(r.industry_code, str(r.month)) for r in found] == [("37", "2012-01-01")] and abs(found[0].jump - np.log(2)) < 0.01
