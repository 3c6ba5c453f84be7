"""Landing folders: CSV files published whole.

Rows are written to a folder beside the target first and take its place when
they are complete, so a reader never sees a half-written folder and a failed
write leaves the old files readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a landed file; a compressed file is read by one task.
ROWS_PER_FILE = 2_000_000


def land_csv(df: DataFrame, folder: str) -> str | None:
    """Write ``df`` as gzip-compressed CSV with one header row per file, replacing
    what ``folder`` held.

    NULL is written as an empty field and the empty string as a quoted empty
    field, so both read back as written; timestamps keep their microseconds.
    Earlier files are moved beside the folder, not deleted; returns where they
    are now, or None if there were none.
    """
    spark = df.sparkSession
    target, run = folder.rstrip("/"), uuid.uuid4().hex[:12]
    staged, earlier = f"{target}.staged-{run}", f"{target}.earlier-{run}"
    # Spark's CSV writer trims spaces unless told otherwise; labels keep them.
    (df.write.mode("errorifexists").option("header", True).option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("encoding", "UTF-8").option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_FILE).csv(staged))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    replaced = fs.exists(path(target))
    if replaced and not fs.rename(path(target), path(earlier)):
        raise OSError(f"cannot move the earlier files of {target}")
    if not fs.rename(path(staged), path(target)):
        if replaced:
            fs.rename(path(earlier), path(target))
        raise OSError(f"cannot move {staged} to {target}")
    return earlier if replaced else None


def read_landed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of a landing folder, every column as text."""
    # Unquoted empty fields are NULL; a quoted empty field is the empty
    # string, so the NULL marker must be something no field spells.
    return (spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8")
            .option("escape", '"').option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))


def as_text(df: DataFrame) -> DataFrame:
    """All columns cast to text, for comparison with a CSV read-back."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
