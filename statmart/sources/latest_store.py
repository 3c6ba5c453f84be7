"""A stored table of batches, each in its own partition.

Writing a batch again replaces that partition alone, so a batch that a stream
replays after a restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH = "batch"


def write_batches(rows: DataFrame, path: str) -> None:
    """Store ``rows`` under their ``batch``, replacing those batches alone."""
    # Adaptive execution packs small batches into few files and splits large ones.
    (rows.hint("rebalance", BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All stored rows with the columns of ``schema``; none if nothing was stored."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.read.schema(schema).parquet(path)
