"""Forecasts, republished series and daily summaries against plain computation."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmart import jobs
from statmart.operators import republished as RE
from statmart.operators import survey_forecast as SF


def series_of(spark, folder):
    """Values by series and month number, and the latest month of each survey."""
    found, last = defaultdict(dict), {}
    for r in spark.read.parquet(f"{folder}/survey_figures.parquet").collect():
        t = r.month.year * 12 + r.month.month
        found[r.survey_id, r.area_code, r.industry_code][t] = r.value
        last[r.survey_id] = max(t, last.get(r.survey_id, 0))
    return found, last


def test_forecasts_add_up_and_beat_last_years_value(spark, sf01):
    series, last = series_of(spark, sf01)
    got = {(r.survey_id, r.area_code, r.industry_code, r.month.year * 12 + r.month.month): r.forecast for r in jobs.reconciled_forecast(spark, sf01).collect()}
    due = {k for k, values in series.items() if any(v is not None for t, v in values.items() if t < last[k[0]])}
    assert set(got) == {(*k, last[k[0]] + ahead) for k in due for ahead in (0, 1)}
    sums = defaultdict(float)
    for (survey, area, industry, t), v in got.items():
        assert v >= 0
        if industry != "SVT":
            sums[survey, area, "SVT", t] += v
    for key, total in sums.items():
        assert math.isclose(total, got[key], rel_tol=1e-6)
    sums.clear()
    for (survey, area, industry, t), v in got.items():
        if area != "00000":
            sums[survey, "00000", industry, t] += v
    for key, total in sums.items():
        assert math.isclose(total, got[key], rel_tol=1e-6)
    errors = []
    for k in due:
        now, before = (series[k].get(last[k[0]] - back) for back in (0, 12))
        if now and before and min(now, before) > 0:
            errors.append((abs(got[*k, last[k[0]]] - now) / now, abs(before - now) / now))
    own, repeated = np.median(errors, axis=0)
    assert own <= 0.85 * repeated


def test_forecast_of_a_month_ignores_that_month(spark, sf001):
    figures = spark.read.parquet(f"{sf001}/survey_figures.parquet")
    survey = figures.agg(F.min("survey_id")).first()[0]
    figures = figures.where(F.col("survey_id") == survey)
    last = figures.agg(F.max("month")).first()[0]
    changed = figures.withColumn("value", F.when(F.col("month") == last, 77).otherwise(F.col("value")))
    one, other = ({tuple(r) for r in SF.reconciled_forecast(f).where(F.col("month") == last).collect()} for f in (figures, changed))
    assert one == other and one


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_republished_series_match_a_search_of_all_pairs(spark, request, scale):
    folder = request.getfixturevalue(scale)
    series, _ = series_of(spark, folder)
    keys = sorted(series)
    first = min(t for v in series.values() for t in v)
    table = np.full((len(keys), max(t for v in series.values() for t in v) - first + 1), np.nan)
    for i, k in enumerate(keys):
        for t, v in series[k].items():
            table[i, t - first] = np.nan if v is None else v
    want = set()
    for i, k in enumerate(keys):
        common = ~np.isnan(table[i]) & ~np.isnan(table)
        equal = table == table[i]
        n, same = common.sum(axis=1), equal.sum(axis=1)
        for j in np.flatnonzero((n >= 24) & (100 * same >= 90 * n)):
            if keys[j][0] > k[0] and len(set(table[i][equal[j]])) >= 12:
                want.add((*k, *keys[j], int(n[j]), int(same[j])))
    got = [tuple(r) for r in jobs.same_series_across_tables(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want) and want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_ranges_of_landing_days_are_close_to_exact(spark, request, scale):
    folder = request.getfixturevalue(scale)
    days = defaultdict(lambda: defaultdict(list))
    for r in spark.read.parquet(f"{folder}/stat_records.parquet").select("stats_id", "landed_at", "tab_code", "area_code", "industry", "value").collect():
        days[r.stats_id][r.landed_at.date()].append(r)
    rows = jobs.sketches_by_landing_day(spark, folder).collect()
    assert len(rows) == 3 * sum(len(d) for d in days.values())
    for r in rows:
        covered = [x for day, some in days[r.stats_id].items() if timedelta(0) <= r.last_day - day < timedelta(r.days) for x in some]
        values = sorted(x.value for x in covered if x.value is not None)
        exact = len({(x.tab_code, x.area_code, x.industry) for x in covered})
        assert (r.record_rows, r.n) == (len(covered), len(values))
        assert abs(r.series_estimate - exact) <= max(0.05 * exact, 1)
        if values:
            low, high = (np.searchsorted(values, r.median, side) for side in ("left", "right"))
            wanted, slack = math.ceil(len(values) / 2), max(0.02 * len(values), 1)
            assert low < high and low + 1 - slack <= wanted <= high + slack
        else:
            assert r.median is None


def test_single_shared_figures_make_no_pairs_to_compare(spark):
    # Made-up series: each of 40 shares one figure with every other one; the last is a copy of the first.
    rows = [(s, s, [(t, s * (t - 1) % 41) for t in range(1, 41)]) for s in range(1, 41)]
    rows.append((99, 99, rows[0][2]))
    series = spark.createDataFrame(rows, "survey_id long, series long, figures array<struct<t:int,value:long>>")
    assert [tuple(r) for r in RE.likely_pairs(series).collect()] == [(1, 99)]


def test_republished_series_with_the_fewest_equal_months(spark):
    # Made-up series with 24 common months scattered over 70, of which 22 have equal values, 12 of them different.
    months = sorted(np.random.default_rng(5).choice(70, 24, replace=False).tolist())
    one = {t: 1000 + t for t in range(70)} | {t: i % 12 for i, t in enumerate(months)}
    other = {t: one[t] for t in months} | {months[22]: 77, months[23]: 78}
    rows = [(k, "00000", "37", f"{2010 + t // 12}-{t % 12 + 1:02d}-01", v) for k, some in ((1, one), (2, other)) for t, v in some.items()]
    figures = spark.createDataFrame(rows + rows[:3], "survey_id long, area_code string, industry_code string, month string, value long")
    got = RE.same_series(figures.withColumn("month", F.to_date("month"))).collect()
    assert [tuple(r) for r in got] == [(1, "00000", "37", 2, "00000", "37", 24, 22)]
