"""One series month holding a third of all rows (invented rows): results stay
exact and whole."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from statmart.operators import revisions as RV

SCHEMA = ("request_id bigint, line_no int, stats_id string, tab_code string, item string, industry string, "
          "area_code string, area string, period string, unit string, value bigint, landed_at timestamp")


def _rows(n_other: int = 2000):
    base = dt.datetime(2021, 1, 1)
    rows = []
    # Hot key: copies and revisions of one series month, a third of all rows.
    for i in range(n_other // 2):
        rows.append((1, i, "T", "001", "売上高", "37通信業", "00000", "全国",
                     "2020年1月" if i % 3 else "2020年1月  p", "百万円", i, base + dt.timedelta(seconds=i % 50)))
    for i in range(n_other):
        label = ["38放送業", "Ｇ情報通信業", "42鉄道業", "その他", "合計"][i % 5]
        rows.append((2 + i % 7, i, "T", "001", "売上高", label, f"{i % 11:05d}", "x",
                     f"20{10 + i % 9}年{1 + i % 12}月", "百万円", i % 97, base + dt.timedelta(days=i % 13)))
    return rows


def _latest_brute(rows):
    best = {}
    for r in rows:
        (rid, line, sid, tab, item, ind, area_code, area, period, unit, value, landed) = r
        if "年" not in period:
            continue
        key = (sid, tab, area_code, ind, period.replace("  p", ""))
        order = (landed, line, rid)
        if key not in best or order > best[key][0]:
            best[key] = (order, value)
    return Counter((k[0], k[1], k[2], k[3], v[1]) for k, v in best.items())


def test_hot_key_latest_revision_is_exact(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter((r.stats_id, r.tab_code, r.area_code, r.industry, r.value)
                  for r in RV.latest_revision_monthly(df).collect())
    assert got == _latest_brute(rows)
    hot = RV.latest_revision_monthly(df).where((F.col("area_code") == "00000") & (F.col("industry") == "37通信業"))
    # Latest landing second is 49; the greatest line number among those wins.
    assert [r.value for r in hot.collect()] == [999]
