"""Properties over generated inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statmart.functions import periods as P
from statmart.functions.labels import section_of
from statmart.operators import stages as S

months = st.tuples(st.integers(1000, 9999), st.integers(1, 12), st.booleans())


@settings(max_examples=5, deadline=None)
@given(st.lists(months, min_size=1, max_size=200))
def test_any_valid_year_and_month_round_trips(spark, items):
    labels = [(f"{y}年{m}月" + ("  p" if prov else ""), y, m) for y, m, prov in items]
    df = spark.createDataFrame(labels, "period string, y int, m int")
    out = df.select("y", "m", P.period_date_text("period").alias("t"), P.period_month("period").alias("d")).collect()
    for r in out:
        assert r.t == f"{r.y:04d}-{r.m:02d}-01"
        assert (r.d.year, r.d.month, r.d.day) == (r.y, r.m, 1)


facts = st.lists(st.tuples(st.integers(30, 99), st.integers(-1000, 1000) | st.none()), min_size=1, max_size=100)


@settings(max_examples=5, deadline=None)
@given(facts)
def test_join_with_unique_keys_keeps_rows_and_sum(spark, rows):
    classified = spark.createDataFrame(
        [("2020-01-01", "i", "a", "n", code, v, "u") for code, v in rows],
        "date string, item string, area string, middle_category_name string, middle_category bigint, "
        "value bigint, unit string",
    ).withColumn("large_category", section_of("middle_category"))
    dim = spark.createDataFrame([(k, f"name {k}") for k in "GHKLMNOPR"], "large_category string, large_category_name string")
    mart = S.build_mart(classified, dim, sort=False)
    assert mart.count() == len(rows)
    want = sum(v for _, v in rows if v is not None) if any(v is not None for _, v in rows) else None
    assert mart.agg(F.sum("value")).first()[0] == want
