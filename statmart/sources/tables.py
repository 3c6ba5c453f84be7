"""Stored tables with atomic replacement.

A replaced table is written to a fresh version folder and only then does the
catalog entry switch to it, so a reader sees the old rows or the new rows,
never a mix, and a job stopped mid-write leaves the published table intact.
Tables are external Parquet tables; a version folder is never reused.  Of the
versions that this process wrote, the current one and the one before it stay,
so that running readers can finish; those of other processes are left alone.
Dropping a table removes the data folders this process wrote for it and
leaves any other folder in place.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Version folders written by this process, per table, so that dropping a
# staging table can remove exactly the data this process created.
_written: dict[str, list[str]] = {}
_lock = threading.Lock()
#: Versions of a table that stay after a replacement, the current one included.
KEPT_VERSIONS = 2
#: Property of a table that tells which run completed its current version.
MADE_BY = "statmart.made_by"


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet source table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    path: str,
    types: dict[str, str] | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read CSV files with one header row.

    Without inference every column is read as text by its header name (so
    ``001`` stays ``001`` and column order does not matter), then the
    columns named in ``types`` are cast; values that do not parse become
    NULL.  A leading byte-order mark is removed from the first header.
    """
    types = {"value": "bigint"} if types is None else types
    # An unquoted empty field is NULL and a quoted empty field ("") the empty
    # string, so the NULL marker is set to text no field spells; spaces and
    # doubled quotes are kept as written.
    df = (spark.read.option("header", True).option("inferSchema", infer).option("encoding", "UTF-8")
          .option("escape", '"').option("nullValue", "\u0000")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    renamed = [F.col(f"`{c}`").alias(c.lstrip("﻿")) for c in df.columns]
    df = df.select(*renamed)
    if not infer:
        df = df.withColumns({c: F.col(f"`{c}`").try_cast(t) for c, t in types.items() if c in df.columns})
    return df


def _name_parts(table: str) -> list[str]:
    return [part.strip("`") for part in table.split(".")]


def _successor(table: str) -> str:
    """The name under which a table with a new schema waits to take its place."""
    *database, name = _name_parts(table)
    return ".".join(f"`{part}`" for part in (*database, f"{name}__next"))


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first().data_type.rstrip("/")


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` exists; ends a replacement that stopped midway."""
    waiting = _successor(table)
    if spark.catalog.tableExists(waiting):
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{_location(spark, waiting)}'")
        spark.sql(f"DROP TABLE {waiting}")
    return spark.catalog.tableExists(table)


def _database_location(spark: SparkSession, table: str) -> str:
    parts = _name_parts(table)
    db = parts[-2] if len(parts) > 1 else spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def _new_version_path(spark: SparkSession, table: str) -> str:
    name = _name_parts(table)[-1]
    return f"{_database_location(spark, table)}/{name}/v-{uuid.uuid4().hex}"


def _written_key(spark: SparkSession, table: str) -> str:
    parts = _name_parts(table)
    if len(parts) == 1:
        parts.insert(0, spark.catalog.currentDatabase())
    return ":".join([spark.sparkContext.applicationId, *parts])


def _register(spark: SparkSession, table: str, path: str) -> None:
    with _lock:
        _written.setdefault(_written_key(spark, table), []).append(path)


def _remove_superseded(spark: SparkSession, table: str) -> None:
    with _lock:
        versions = _written[_written_key(spark, table)]
        old = versions[:-KEPT_VERSIONS]
        del versions[:-KEPT_VERSIONS]
    for path in old:
        _delete_path(spark, path)


def _same_schema(a, b) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def replace_table(df: DataFrame, table: str) -> None:
    """Create or replace ``table`` with the rows and schema of ``df``.

    The rows are written completely to a new version folder first; then the
    table is created, pointed at the new folder, or (when the schema
    changes) re-created over it.  The old version stays untouched until then.
    Between the two steps of a re-creation the catalog lacks the table; after a
    stop there, the next use through this module puts the new one in its place.
    """
    spark = df.sparkSession
    path = _new_version_path(spark, table)
    df.write.mode("errorifexists").parquet(path)
    _register(spark, table, path)
    if not table_exists(spark, table):
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        return
    old = spark.table(table).schema
    new = spark.read.parquet(path).schema
    if _same_schema(old, new) and spark.catalog.getTable(table).tableType == "EXTERNAL":
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a managed table; replace_table only swaps external tables")
        spark.sql(f"CREATE TABLE {_successor(table)} USING parquet LOCATION '{path}'")
        spark.sql(f"DROP TABLE {table}")
        table_exists(spark, table)
    _remove_superseded(spark, table)


def _maker(spark: SparkSession, table: str, run: str) -> str:
    """A text that stands for ``run`` and the current version of ``table``."""
    return hashlib.sha256(f"{run}\n{_location(spark, table)}".encode()).hexdigest()


def set_made_by(spark: SparkSession, table: str, run: str) -> None:
    """Note that the current version of ``table`` was completed by ``run``."""
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{MADE_BY}' = '{_maker(spark, table, run)}')")


def is_made_by(spark: SparkSession, table: str, run: str) -> bool:
    """Whether ``run`` completed the current version of ``table``."""
    if not table_exists(spark, table):
        return False
    return spark.sql(f"SHOW TBLPROPERTIES {table} ('{MADE_BY}')").first().value == _maker(spark, table, run)


def load_overwrite(spark: SparkSession, source: DataFrame | str, table: str) -> None:
    """Load an extract (a frame or a CSV path) into ``table``, replacing it."""
    df = read_csv(spark, source) if isinstance(source, str) else source
    replace_table(df, table)


def load_append(spark: SparkSession, source: DataFrame | str, table: str) -> None:
    """Append an extract to ``table``, creating the table when absent.

    Nothing is deduplicated: loading the same extract twice holds it twice.
    Columns are matched by name; one that the extract lacks is an error.
    """
    df = read_csv(spark, source) if isinstance(source, str) else source
    if not table_exists(spark, table):
        replace_table(df, table)
    else:
        df.select(spark.table(table).columns).write.mode("append").insertInto(table)
        spark.sql(f"REFRESH TABLE {table}")


def table_row_count(spark: SparkSession, table: str) -> DataFrame:
    """One row: the table's total number of rows (not the rows just added)."""
    return read_table(spark, table).agg(F.count(F.lit(1)).alias("num_rows"))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Scan a stored table by its qualified name."""
    table_exists(spark, table)
    return spark.table(table)


def superseded_versions(spark: SparkSession, table: str) -> DataFrame:
    """``path`` of every folder of ``table`` that is not its current version.

    Those of earlier processes stay until an operator removes them, once no
    reader needs them any more.
    """
    current = _location(spark, table)
    folder = spark._jvm.org.apache.hadoop.fs.Path(current).getParent()
    listed = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    paths = [s.getPath().toString() for s in listed if s.getPath().getName() != current.rpartition("/")[2]]
    return spark.createDataFrame([(p,) for p in sorted(paths)], "path string")


def drop_table(spark: SparkSession, table: str, if_exists: bool = False) -> None:
    """Drop ``table``; a missing table is an error unless ``if_exists``.

    Data folders that this process wrote for the table are removed with it;
    any other data stays where it is.
    """
    if not table_exists(spark, table):
        if if_exists:
            return
        raise ValueError(f"table {table} does not exist")
    key = _written_key(spark, table)
    spark.sql(f"DROP TABLE {table}")
    with _lock:
        paths = _written.pop(key, [])
    for p in paths:
        _delete_path(spark, p)


def _delete_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
