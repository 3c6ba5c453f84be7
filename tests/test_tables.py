"""Stored tables, landing folders and the full refresh, offline."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_CSV, write_text
from statmart import context as CX
from statmart.operators import stages as S
from statmart.plans import refresh as RF
from statmart.sources import landing as LD
from statmart.sources import tables as TB


def _extract(scratch):
    folder = os.path.join(scratch, "extract")
    os.makedirs(folder)
    write_text(os.path.join(folder, "part.csv"), GOLDEN_CSV)
    return folder


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_overwrite_twice_holds_one_copy(spark, scratch):
    db = CX.new_database(spark, "t_overwrite")
    path = _extract(scratch)
    TB.load_overwrite(spark, path, f"{db}.raw")
    TB.load_overwrite(spark, path, f"{db}.raw")
    assert spark.table(f"{db}.raw").count() == 20


def test_append_twice_holds_two_copies_and_counts_total(spark, scratch):
    db = CX.new_database(spark, "t_append")
    path = _extract(scratch)
    TB.load_append(spark, path, f"{db}.raw")
    out = RF.load_append_and_count(spark, path, f"{db}.raw")
    assert out.collect()[0].num_rows == 40
    assert TB.table_row_count(spark, f"{db}.raw").collect()[0].num_rows == 40


def test_replace_changes_schema_and_rows(spark, scratch):
    db = CX.new_database(spark, "t_replace")
    raw = TB.read_csv(spark, _extract(scratch))
    TB.replace_table(raw, f"{db}.t")
    TB.replace_table(S.build_monthly(spark.table(f"{db}.t")), f"{db}.t")
    out = spark.table(f"{db}.t")
    assert out.columns == ["date", "item", "industry", "area", "value", "unit"]
    assert out.count() == 17


def test_drop_missing_table_is_an_error_unless_if_exists(spark):
    db = CX.new_database(spark, "t_drop")
    with pytest.raises(ValueError):
        TB.drop_table(spark, f"{db}.nothing")
    TB.drop_table(spark, f"{db}.nothing", if_exists=True)


def test_refresh_twice_gives_same_tables_and_drops_raw(spark, scratch):
    db = CX.new_database(spark, "t_refresh")
    path = _extract(scratch)
    first = _rows(RF.daily_full_refresh(spark, path, db))
    tables = {n: _rows(spark.table(f"{db}.{n}")) for n in ("monthly", "classified", "section_dim", "mart")}
    second = _rows(RF.daily_full_refresh(spark, path, db))
    assert first == second
    assert sum(first.values()) == 8
    for n, rows in tables.items():
        assert _rows(spark.table(f"{db}.{n}")) == rows
    present = {r.table_name: r.present for r in RF.tables_present(spark, db).collect()}
    assert present == {"raw": False, "monthly": True, "classified": True, "section_dim": True, "mart": True}
    assert _rows(RF.daily_full_refresh(spark, path, db)) == _rows(S.single_plan_mart(TB.read_csv(spark, path)))


@pytest.mark.parametrize("stop_at", RF.STEPS)
def test_restart_after_stop_matches_uninterrupted_run(spark, scratch, stop_at):
    db = CX.new_database(spark, "t_restart")
    path = _extract(scratch)

    def stop(step):
        if step == stop_at:
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        RF.daily_full_refresh(spark, path, db, on_step=stop)
    out = RF.daily_full_refresh(spark, path, db)
    expected = _rows(S.single_plan_mart(TB.read_csv(spark, path)))
    assert _rows(out) == expected
    assert not TB.table_exists(spark, f"{db}.raw")
    for n in ("monthly", "classified", "section_dim", "mart"):
        assert TB.table_exists(spark, f"{db}.{n}")


def test_stop_before_publishing_keeps_old_mart(spark, scratch):
    db = CX.new_database(spark, "t_keep")
    path = _extract(scratch)
    before = _rows(RF.daily_full_refresh(spark, path, db))

    def stop(step):
        if step == "classified":
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        RF.daily_full_refresh(spark, path, db, on_step=stop)
    assert _rows(S.sort_mart(spark.table(f"{db}.mart"))) == before


def test_land_csv_round_trip(spark, scratch):
    # Invented rows with commas, quotes, spaces, NULL and empty text.
    df = spark.createDataFrame(
        [("a,b", None, "", 'q"x', 12), (" 全国 ", "x", "y", "z", None)],
        "c1 string, c2 string, c3 string, c4 string, v bigint")
    folder = os.path.join(scratch, "land")
    spark.createDataFrame([("old",)], "c1 string").write.csv(folder, header=True)
    earlier = LD.land_csv(df, folder)
    assert [r.c1 for r in spark.read.csv(earlier, header=True).collect()] == ["old"]
    assert spark.read.csv(folder, header=True).count() == 2
    back = LD.read_landed_folder(spark, folder)
    assert back.columns == ["c1", "c2", "c3", "c4", "v"]
    assert _rows(back) == _rows(LD.as_text(df))


def test_mart_of_every_table_keeps_dimensions_apart(spark):
    # Invented rows: table A has a G header, table B does not.
    rows = [
        ("A", "売上高", "Ｇ情報通信業", "全国", "2020年1月", "百万円", 1),
        ("A", "売上高", "37通信業", "全国", "2020年1月", "百万円", 2),
        ("B", "売上高", "37通信業", "全国", "2020年1月", "百万円", 3),
        ("B", "売上高", "Ｇ別名", "全国", "2020年2月", "百万円", 4),
        ("B", "売上高", "Ｇ別名２", "全国", "2020年2月", "百万円", 5),
    ]
    raw = spark.createDataFrame(rows, "stats_id string, item string, industry string, area string, period string, "
                                      "unit string, value bigint")
    out = sorted((r.stats_id, r.large_category_name, r.value) for r in RF.mart_all_tables(raw).collect())
    assert out == [("A", "情報通信業", 2), ("B", "別名", 3), ("B", "別名２", 3)]


def test_upsert_keeps_latest_and_remerge_is_harmless(spark, scratch):
    # Invented revisions of one series month, landed on two days.
    rows = [
        (1, 5, "T", "001", "00000", "37通信業", "2020年1月  p", "売上高", "全国", "百万円", 10, "2021-01-01 10:00:00"),
        (2, 5, "T", "001", "00000", "37通信業", "2020年1月", "売上高", "全国", "百万円", 11, "2021-03-01 10:00:00"),
        (3, 6, "T", "001", "00000", "38放送業", "2020年1月", "売上高", "全国", "百万円", 7, "2021-01-01 10:00:00"),
    ]
    schema = ("request_id bigint, line_no int, stats_id string, tab_code string, area_code string, industry string, "
              "period string, item string, area string, unit string, value bigint, landed_at string")
    df = spark.createDataFrame(rows, schema).withColumn("landed_at", F.to_timestamp("landed_at"))
    store = os.path.join(scratch, "store")
    later = df.where(F.col("request_id") == 2)
    earlier = df.where(F.col("request_id") != 2)
    RF.mart_upsert_by_landing(later, store)
    RF.mart_upsert_by_landing(earlier, store)
    out = RF.mart_upsert_by_landing(earlier, store)
    got = sorted((r.industry, r.value, r.middle_category) for r in out.collect())
    assert got == [("37通信業", 11, 37), ("38放送業", 7, 38)]


def test_days_merged_in_portions_and_compacted_equal_one_merge(spark, sf001, scratch):
    records = spark.read.parquet(os.path.join(sf001, "stat_records.parquet"))
    batches, store = RF.landing_batches(records), os.path.join(scratch, "store")
    expected = _rows(RF.mart_upsert_by_landing(records, os.path.join(scratch, "all_at_once")))
    assert RF.read_mart_store(batches, store).count() == 0
    # Every landing day is divided among all portions.
    portions = [batches.where(F.pmod(F.xxhash64("industry", "date"), F.lit(3)) == i) for i in range(3)]
    for i in (2, 0, 2):
        RF.merge_landing_batch(portions[i], store)
    before = _files(store)
    partly = _rows(RF.read_mart_store(batches, store))
    superseded = {r.path.removeprefix("file:") for r in RF.compact_mart_store(records, store).collect()}
    assert _rows(RF.read_mart_store(batches, store)) == partly
    data = {f for f in before if f.endswith(".parquet")}
    kept = {f for f in _files(store) if f.endswith(".parquet")} - superseded
    assert data <= superseded and len(kept) < len(data) and before.items() <= _files(store).items()
    # A compaction that stopped leaves a folder without its mark; readers and merges pass it by.
    os.makedirs(os.path.join(store, "generation-000002"))
    for i in (1, 0):
        RF.merge_landing_batch(portions[i], store)
    assert _rows(RF.read_mart_store(batches, store)) == expected
    RF.compact_mart_store(records, store)
    assert _rows(RF.read_mart_store(batches, store)) == expected


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs}


def test_replaced_tables_keep_two_versions(spark):
    db = CX.new_database(spark, "t_versions")
    for i in range(5):
        TB.replace_table(spark.range(i + 1), f"`{db}`.`t`" if i % 2 else f"{db}.t")
    folder = spark.catalog.getDatabase(db).locationUri.removeprefix("file:")
    assert spark.table(f"{db}.t").count() == 5
    assert os.listdir(folder) == ["t"] and len(os.listdir(os.path.join(folder, "t"))) == TB.KEPT_VERSIONS


def test_versions_of_earlier_processes_are_listed(spark, monkeypatch):
    table = f"{CX.new_database(spark, 't_listed')}.t"
    for i in range(4):
        monkeypatch.setattr(TB, "_written", {})  # a new process knows nothing of earlier ones
        TB.replace_table(spark.range(i), table)
    old = [r.path for r in TB.superseded_versions(spark, table).collect()]
    assert sorted(spark.read.parquet(p).count() for p in old) == [0, 1, 2]
    assert TB.read_table(spark, table).count() == 3


def test_a_stop_while_the_schema_changes_leaves_the_new_table(spark, monkeypatch):
    table = f"{CX.new_database(spark, 't_stopped')}.t"
    TB.replace_table(spark.range(3), table)
    run = spark.sql

    def stop_after_drop(query, *args, **kwargs):
        done = run(query, *args, **kwargs)
        if query == f"DROP TABLE {table}":
            raise InterruptedError
        return done

    monkeypatch.setattr(spark, "sql", stop_after_drop)
    with pytest.raises(InterruptedError):
        TB.replace_table(spark.range(5).selectExpr("id AS other"), table)
    monkeypatch.undo()
    assert not spark.catalog.tableExists(table)
    found = TB.read_table(spark, table)
    assert found.columns == ["other"] and found.count() == 5
