"""Queries without a SQL statement: checked by brute force, held-out
accuracy or exact small cases."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from statmart.operators import classify as CL
from statmart.operators import components as CC
from statmart.operators import reports as R
from statmart.operators import revisions as RV
from statmart.operators import series as SE
from statmart.operators import sketches as SK
from statmart.sources.tables import read_source


@pytest.fixture(scope="module")
def records01(spark, sf01):
    return read_source(spark, sf01, "stat_records")


def test_label_groups_match_union_find(spark, odd):
    records = read_source(spark, odd, "stat_records")
    pairs = [tuple(r) for r in records.select("cat01_code", "industry").distinct().collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code, label in pairs:
        if label is None:
            continue
        find(("l", label))
        if code is not None:
            parent[find(("c", code))] = find(("l", label))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        codes = sorted(v for k, v in nodes if k == "c")
        labels = [v for k, v in nodes if k == "l"]
        for label in labels:
            want[label] = (codes[0] if codes else None, len(labels))
    got = {r.industry: (r.group_code, r.labels) for r in CC.label_variant_groups(records).collect()}
    assert got == want


def test_label_groups_join_spellings_through_codes(spark):
    # Invented pairs: a-b share code 1, b-c share code 2; d is alone; e has no code.
    rows = [("1", "a"), ("1", "b"), ("2", "b"), ("2", "c"), ("3", "d"), (None, "e"), ("4", None)]
    df = spark.createDataFrame(rows, "cat01_code string, industry string")
    got = {r.industry: (r.group_code, r.labels) for r in CC.label_variant_groups(df).collect()}
    assert got == {"a": ("1", 3), "b": ("1", 3), "c": ("1", 3), "d": ("3", 1), "e": (None, 1)}


def test_distinct_series_estimate_within_five_percent(records01):
    exact = {r.stats_id: (r.n, r.rows) for r in records01.groupBy("stats_id").agg(
        F.count_distinct(F.coalesce("tab_code", F.lit("\0")), F.coalesce("area_code", F.lit("\0")),
                         F.coalesce("industry", F.lit("\0"))).alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in SK.approx_distinct_series(records01).collect():
        n, rows = exact[r.stats_id]
        assert abs(r.series_estimate - n) <= 0.05 * n
        assert r.record_rows == rows


def test_quantiles_within_one_percent_of_rank(records01):
    latest = RV.latest_revision_monthly(records01)
    values = defaultdict(list)
    for r in latest.where(F.col("value").isNotNull()).select("stats_id", "tab_code", "unit", "value").collect():
        values[(r.stats_id, r.tab_code, r.unit)].append(r.value)
    for r in SK.approx_value_quantiles(latest).collect():
        v = sorted(values[(r.stats_id, r.tab_code, r.unit)])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_new_labels_classified_well(spark, records01, sf01):
    reviews = read_source(spark, sf01, "label_reviews")
    pred = CL.classify_new_labels(reviews, records01)
    catalog = R.label_catalog(records01).where((F.col("kind") == "division") & F.col("large_category").isNotNull())
    joined = pred.join(catalog.select("industry", F.col("large_category").alias("truth")), "industry")
    total = joined.count()
    right = joined.where((F.col("kind") == "division") & (F.col("section") == F.col("truth"))).count()
    assert total > 0 and right / total >= 0.6
    reviewed = {r.industry for r in reviews.select("industry").collect()}
    assert not any(r.industry in reviewed for r in pred.collect())


def test_classifier_holds_out_reviews(spark, sf01):
    # Train on half the distinct reviewed labels, predict the other half.
    reviews = read_source(spark, sf01, "label_reviews")
    labels = sorted({r.industry for r in reviews.select("industry").collect() if r.industry is not None})
    held = set(labels[::2])
    train = reviews.where(~F.col("industry").isin(list(held)))
    test = spark.createDataFrame([(x,) for x in held], "industry string")
    pred = {r.industry: r.kind for r in CL.predict(test, CL.train(train)).collect()}
    majority = defaultdict(lambda: defaultdict(int))
    for r in reviews.where(F.col("industry").isin(list(held))).collect():
        majority[r.industry][r.kind] += 1
    right = sum(1 for x in held if pred[x] == max(majority[x].items(), key=lambda kv: kv[1])[0])
    assert right / len(held) >= 0.6


def _series_frame(spark, values, start_year=2015):
    rows = []
    for i, v in enumerate(values):
        y, m = start_year + i // 12, i % 12 + 1
        rows.append(("T", "001", "00000", "37通信業", f"{y:04d}-{m:02d}-01", v))
    return spark.createDataFrame(rows, "stats_id string, tab_code string, area_code string, industry string, "
                                       "date string, value bigint")


def test_seasonal_adjustment_flattens_a_pure_seasonal_series(spark):
    season = [80, 90, 100, 110, 120, 130, 120, 110, 100, 90, 80, 70]
    df = _series_frame(spark, [s * 10 for s in season] * 5)
    df = RV.with_valid_month(df)
    out = SE.seasonal_adjustment(df, ["stats_id", "tab_code", "area_code", "industry"]).collect()
    adjusted = [r.adjusted for r in out]
    mean = sum(adjusted) / len(adjusted)
    assert all(abs(a - mean) / mean < 0.01 for a in adjusted)
    assert {r.model for r in out} == {"multiplicative"}


def test_forecast_beats_last_value_on_held_out_month(spark):
    # A seasonal series with steady growth: hold out the last month.
    season = [80, 90, 100, 110, 120, 130, 120, 110, 100, 90, 80, 70]
    values = [int(s * 10 * (1 + 0.02 * (i // 12))) for i, s in enumerate(season * 4)]
    df = _series_frame(spark, values[:-1]).withColumn("month", F.to_date("date"))
    out = SE.forecast_next_month(df).collect()[0]
    assert out.month.isoformat() == "2018-12-01"
    assert abs(out.forecast - values[-1]) < abs(values[-2] - values[-1])


def test_missing_months_on_small_series(spark):
    df = _series_frame(spark, [1, 2, 3, 4, 5, 6])
    df = df.where(~F.col("date").isin("2015-02-01", "2015-04-01"))
    got = sorted(r.month.isoformat() for r in SE.missing_months(df).collect())
    assert got == ["2015-02-01", "2015-04-01"]


def test_level_shift_found_on_a_step_series(spark):
    # Invented series: small wiggles, then one jump of 500.
    values = [100, 101, 99, 100, 102, 101, 601, 600, 602, 601]
    df = _series_frame(spark, values)
    out = [(r.month.isoformat(), r.change) for r in SE.series_level_shifts(df).collect()]
    assert out == [("2015-07-01", 500)]
