"""What keeps tasks small when tables grow (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow as pa
import pytest

from statmart import context as CX
from statmart.functions import periods as P
from statmart.operators import changes as CH
from statmart.operators import revisions as RV
from statmart.operators import stages as S
from statmart.plans import incremental as IR
from statmart.plans import refresh as RF
from statmart.sources import landing as LD
from statmart.sources import tables as TB

HEADER = "表章項目,事業活動の産業,地域,時間軸（年・四半期・月）,unit,value"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _before_shuffle(df) -> str:
    """The part of a plan that runs in the tasks which read the input."""
    return _plan(df).rpartition("Exchange")[2]


def _records(spark):
    rows = [("売上高", f"{37 + i % 3}通信業", "全国", f"2020年{1 + i % 12}月", "百万円", i) for i in range(60)]
    return spark.createDataFrame(rows, "item string, industry string, area string, period string, unit string, value long")


def test_named_refresh_keeps_what_it_completed(spark):
    records, db = _records(spark), CX.new_database(spark, "named")

    def stop(step):
        if step == "classified":
            raise InterruptedError

    def places():
        return [TB._location(spark, f"`{db}`.`{t}`") for t in ("monthly", "classified")]

    with pytest.raises(InterruptedError):
        RF.daily_full_refresh(spark, records, db, on_step=stop, run="a")
    stored = places()
    first = RF.daily_full_refresh(spark, records, db, run="a").collect()
    assert places() == stored and len(first) == 60
    # Another refresh builds all tables anew, from its own extract.
    assert RF.daily_full_refresh(spark, records.where("value < 30"), db, run="b").count() == 30
    assert not set(places()) & set(stored)
    # So does the first one, because its tables were replaced.
    assert RF.daily_full_refresh(spark, records, db, run="a").collect() == first


def test_landed_csv_is_compressed_and_read_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(LD, "ROWS_PER_FILE", 20)
    records = _records(spark).coalesce(1)
    LD.land_csv(records, f"{scratch}/landed")
    assert len(glob.glob(f"{scratch}/landed/*.csv.gz")) == 3
    assert sorted(TB.read_csv(spark, f"{scratch}/landed").collect()) == sorted(records.collect())


def _sorted_in_parts(spark, monkeypatch, sort, key):
    monkeypatch.setattr(S, "ROWS_PER_SORT", 10)
    result = sort(S.build_classified(S.build_monthly(_records(spark))))
    assert result.rdd.getNumPartitions() == 6
    keys = [r[key] for r in result.collect()]
    assert keys == sorted(keys) and len(keys) == 60
    assert sort(result.where("false")).collect() == []


def test_rows_sorted_by_division_are_spread_by_their_number(spark, monkeypatch):
    _sorted_in_parts(spark, monkeypatch, S.sort_by_division, "middle_category")


def test_rows_sorted_by_name_are_spread_by_their_number(spark, monkeypatch):
    _sorted_in_parts(spark, monkeypatch, S.sort_by_division_name, "middle_category_name")


def test_sorted_parts_grow_before_there_are_too_many(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_SORT", 10)
    monkeypatch.setattr(S, "PARTS_SENT_AT_ONCE", 4)
    result = S.sort_by_division_name(S.build_classified(S.build_monthly(_records(spark))))
    names = [r.middle_category_name for r in result.collect()]
    assert result.rdd.getNumPartitions() == 4 and names == sorted(names) and len(names) == 60
    assert [S.parts_to_sort(n) for n in (0, 1, 11, 160, 161, 401)] == [1, 1, 2, 4, 5, 11]


def test_tasks_that_read_many_rows_do_not_sort_them(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_SORT", 10)

    def shuffles_and_early_sorts(keys):
        rows = spark.range(0, 60, 1, 2).selectExpr(f"id % {keys} AS k", "id AS at", "id * 10 AS v")
        latest = RV.latest_per_key(rows, ["k"], ["v"], ["at"])
        seen = _plan(latest).count("Exchange"), _before_shuffle(latest).count("Sort")
        assert sorted(r.v for r in latest.collect()) == [i * 10 for i in range(60 - keys, 60)]
        return seen

    assert shuffles_and_early_sorts(30) == (1, 1)
    monkeypatch.setattr(RV, "ROWS_PER_READ", 29)
    assert shuffles_and_early_sorts(30) == (1, 0)
    # The many rows of a key are reduced in several tasks before they meet.
    assert shuffles_and_early_sorts(2) == (2, 0)


def test_versions_are_counted_after_the_shuffle(spark):
    versions = spark.createDataFrame([], "mart_id long, version int, date string, item string, area string, "
                                     "large_category string, large_category_name string, middle_category long, "
                                     "middle_category_name string, value long, unit string")
    assert "Aggregate" not in _before_shuffle(CH.mart_changes(versions))


def test_bodies_are_not_broadcast(spark, scratch):
    pairs = "array<struct<name:string,value:string>>"
    requests = spark.createDataFrame([(1, "t", "001", None, "http://api", [])], "request_id long, stats_id string, "
                                     f"tab_code string, area_code string, endpoint string, params {pairs}")
    body = f"{HEADER}\n売上高,37通信業,全国,2020年1月,百万円,5\n".encode()
    found = IR.query_api(requests, lambda url, params, timeout: (200, "text/csv", body), scratch, ("001", "売上高"), ("00000", "全国"))
    assert "BroadcastHashJoin" not in _plan(found) and [r.value for r in found.collect()] == [5]


def test_labels_of_months_become_dates(spark):
    labels = {"2020年1月": "2020-01-01", "2020年11月  p": "2020-11-01", "2020年1月  p": "2020-01-01", "年月": "年-01", "月": "-01",
              "2020年1月p": "2020年1-01p", "2020年123月": "2020年123-01", "2020年\n月": "2020-0\n-01", None: None}
    df = spark.createDataFrame([(k,) for k in labels], "period string")
    assert {r[0]: r[1] for r in df.select("period", P.period_date_text("period")).collect()} == labels
