"""Chains of labels, NULL series keys, reordered extracts and table folders."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from statmart import context as CX
from statmart.operators.components import connected_components, label_variant_groups
from statmart.operators.series import seasonal_adjustment
from statmart.sources import tables as TB


def test_long_chain_of_labels_is_one_group(spark):
    links = [(f"{i + d:04d}", f"label {i:04d}") for i in range(300) for d in (0, 1)]
    groups = label_variant_groups(spark.createDataFrame(links, "cat01_code string, industry string")).collect()
    assert {(r.group_code, r.labels) for r in groups} == {("0000", 300)} and len(groups) == 300


def test_components_of_loops_nulls_and_repeats(spark):
    edges = [(1, 1), (3, 2), (2, 3), (5, 4), (4, 6), (None, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 2), (3, 2), (4, 4), (5, 4), (6, 4)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_series_with_a_null_key_is_adjusted(spark):
    rows = [(None, datetime.date(2018 + m // 12, m % 12 + 1, 1), 100 + 10 * (m % 12)) for m in range(60)]
    series = spark.createDataFrame(rows, "area string, month date, value long")
    adjusted = seasonal_adjustment(series, key=("area",))
    assert adjusted.where(F.col("seasonal_factor").isNotNull()).count() == 60


def test_append_matches_columns_by_name(spark):
    table = f"{CX.new_database(spark, 't_names')}.raw"
    TB.load_append(spark, spark.createDataFrame([("a", "i")], "area string, item string"), table)
    TB.load_append(spark, spark.createDataFrame([("i", "a")], "item string, area string"), table)
    assert {(r.area, r["item"]) for r in spark.table(table).collect()} == {("a", "i")}
