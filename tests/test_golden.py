"""The four stages on a small invented extract, checked row by row."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fixtures import GOLDEN_CSV, GOLDEN_MART, write_text
from statmart.functions import labels as L
from statmart.functions import periods as P
from statmart.operators import stages as S
from statmart.sources.tables import read_csv


def _raw(spark, scratch, text=GOLDEN_CSV):
    folder = os.path.join(scratch, "extract")
    os.makedirs(folder)
    write_text(os.path.join(folder, "service_industry_sales.csv"), text)
    return read_csv(spark, folder)


def test_stage_row_counts(spark, scratch):
    raw = _raw(spark, scratch)
    monthly = S.build_monthly(raw)
    assert raw.count() == 20
    assert monthly.count() == 17
    assert S.build_classified(monthly).count() == 8
    dim = {tuple(r) for r in S.build_section_dim(monthly).collect()}
    assert dim == {("G", "情報通信業"), ("H", "運輸業，郵便業"), ("O", "教育，学習支援業")}


def test_mart_rows_in_order(spark, scratch):
    raw = _raw(spark, scratch)
    mart = S.single_plan_mart(raw)
    assert mart.columns == [
        "date", "item", "area", "large_category", "large_category_name",
        "middle_category", "middle_category_name", "value", "unit",
    ]
    rows = [(r.date, r.large_category, r.large_category_name, r.middle_category, r.middle_category_name, r.value)
            for r in mart.collect()]
    assert rows == GOLDEN_MART
    assert {(r.item, r.area, r.unit) for r in mart.collect()} == {("売上高", "全国", "百万円")}


def test_byte_order_mark_and_reordered_columns(spark, scratch):
    lines = GOLDEN_CSV.strip("\n").split("\n")
    reordered = []
    for line in lines:
        item, industry, area, period, unit, value = line.split(",") if line.count(",") == 5 else (None,) * 6
        reordered.append(",".join([value, "extra", period, unit, area, industry, item]))
    text = "﻿" + "\n".join(reordered) + "\n"
    raw = _raw(spark, scratch, text)
    mart = S.single_plan_mart(raw)
    rows = [(r.date, r.large_category, r.large_category_name, r.middle_category, r.middle_category_name, r.value)
            for r in mart.collect()]
    assert rows == GOLDEN_MART


def test_duplicate_section_names_multiply_rows(spark, scratch):
    # One more header spelling for G: the division-37 rows double.
    text = GOLDEN_CSV + "売上高,G情報通信,全国,2020年1月,百万円,1\n"
    mart = S.single_plan_mart(_raw(spark, scratch, text))
    assert mart.count() == 11
    assert mart.where(F.col("middle_category") == 37).count() == 6


PERIODS = [
    ("2020年1月", True, "2020-01-01", "2020-01-01"),
    ("2020年01月", True, "2020-01-01", "2020-01-01"),
    ("2020年12月", True, "2020-12-01", "2020-12-01"),
    ("2020年3月  p", True, "2020-03-01", "2020-03-01"),
    ("2020年3月 p", True, "2020年3-01 p", None),
    ("2020年3月p", True, "2020年3-01p", None),
    ("2020年3月  r", True, "2020年3-01  r", None),
    ("2020年13月", True, "2020-13-01", None),
    ("2020年１月", True, "2020-0１-01", None),
    ("令和2年1月", True, "令和2-01-01", None),
    ("2020年", False, None, None),
    ("2020年度", False, None, None),
    ("2020年1～3月期", False, None, None),
    (None, False, None, None),
]


def test_month_start_as_date(spark):
    df = spark.createDataFrame([("2020-01月",), ("2020-13月",), ("2020年1～3月期",), (None,)], "p string")
    out = [r[0] for r in df.select(P.month_start("p", as_date=True)).collect()]
    assert [None if d is None else d.isoformat() for d in out] == ["2020-01-01", None, None, None]


def test_period_rewrites(spark):
    df = spark.createDataFrame([(p,) for p, *_ in PERIODS], "period string")
    out = df.select(
        "period",
        F.coalesce(P.is_monthly("period"), F.lit(False)).alias("kept"),
        F.when(P.is_monthly("period"), P.period_date_text("period")).alias("date"),
        P.period_month("period").alias("month"),
    ).collect()
    got = {r.period: (r.kept, r.date, None if r.month is None else r.month.isoformat()) for r in out}
    for period, kept, date, month in PERIODS:
        assert got[period] == (kept, date, month), period


LABELS = [
    ("4航空運輸業", 46, "空運輸業", "H"),
    ("04水産養殖業", 4, "水産養殖業", None),
    ("5鉱業", 5, "業", None),
    ("371固定電気通信業", 37, "1固定電気通信業", "G"),
    ("82cうち新区分", 82, "cうち新区分", "O"),
    ("93政治・経済・文化団体", 93, "政治・経済・文化団体", "R"),
    ("37", 37, "", "G"),
    ("4", 46, None, "H"),
    ("ＸＸその他", None, "その他", None),
]


def test_label_split(spark):
    df = spark.createDataFrame([(l,) for l, *_ in LABELS], "industry string")
    code = L.division_code("industry")
    out = df.select("industry", code.alias("c"), L.division_name("industry").alias("n"),
                    L.section_of(code).alias("s")).collect()
    got = {r.industry: (r.c, r.n, r.s) for r in out}
    for label, c, n, s in LABELS:
        assert got[label] == (c, n, s), label


def test_header_keys(spark):
    labels = ["３７通信業", "G　情報通信業", "ＸＸその他", "総数", "", None, "37通信業", "合計"]
    df = spark.createDataFrame([("2020年1月", x) for x in labels], "period string, industry string")
    monthly = S.build_monthly(df.select("period", "industry", F.lit("i").alias("item"), F.lit("a").alias("area"),
                                        F.lit("u").alias("unit"), F.lit(1).cast("bigint").alias("value")))
    dim = {tuple(r) for r in S.build_section_dim(monthly).collect()}
    assert dim == {("3", "７通信業"), ("G", "　情報通信業"), ("X", "Ｘその他"), ("総", "数"), (None, None)}


def test_nfkc(spark):
    df = spark.createDataFrame([("Ｇ",), ("㈱ｶﾞ①",), (None,)], "s string")
    assert [r[0] for r in df.select(L.normalize_nfkc("s")).collect()] == ["G", "(株)ガ1", None]


def test_section_range_bounds(spark):
    df = spark.range(0, 100).select(F.col("id").alias("code"))
    out = dict(df.select("code", L.section_of("code").alias("s")).collect())
    counts = {}
    for s in out.values():
        if s:
            counts[s] = counts.get(s, 0) + 1
    assert counts == {"G": 5, "H": 8, "K": 3, "L": 3, "M": 3, "N": 3, "O": 1, "P": 3, "R": 8}
    for neighbour in (36, 50, 67, 71, 81, 86, 87, 96):
        assert out[neighbour] is None
