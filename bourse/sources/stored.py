"""Date-partitioned Parquet tables that jobs keep between runs.

Writes use dynamic partition overwrite: a write replaces exactly the date
partitions present in the data it writes and leaves every other date alone.
Re-running a write with the same rows therefore leaves the same table.

Two marks make a table survive a stop at any moment.  A table counts as there
only after its first write has finished, so a half-written start is written
again.  And rows merged from partitions that they replace are first stored
whole beside the table; if the run stops while it replaces partitions, the next
run puts the stored rows in place before it reads the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from bourse.schemas import FACT_COLUMNS
from bourse.storage import path_exists, touch

HISTORY_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("close", LongType()),
        StructField("volume", LongType()),
        StructField("dayoff", StringType()),
        StructField("date", DateType()),
    ]
)


#: Facts as stored, their date last as a partition.
FACTS_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("close", LongType()),
        StructField("volume", LongType()),
        *(StructField(c, DoubleType()) for c in FACT_COLUMNS[4:]),
        StructField("date", DateType()),
    ]
)


def write_parallelism(df: DataFrame) -> int:
    """Tasks used to write a date-partitioned table: as many as the session gives a shuffle, so that a task's share of
    the dates stays small in a large table, and at least one per core of the cluster."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def write_by_date(df: DataFrame, path: str, partition_col: str = "date", dealt: bool = True) -> None:
    """Replace the date partitions present in ``df`` (one file per date).

    Rows are hash-partitioned by date first, so each date is written by a
    single task and lands in a single file.  That suits many small partitions; where a few hold all rows, ``dealt=False``
    lets every task write a file with the rows that it has.
    """
    (
        (df.repartition(write_parallelism(df), partition_col) if dealt else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    mark_finished(df.sparkSession, path)


def mark_finished(spark: SparkSession, path: str) -> None:
    """Dynamic overwrites leave no mark of their own that a write has finished."""
    if not table_exists(spark, path):
        touch(spark, f"{path}/_SUCCESS")


def merge_by_date(merged: DataFrame, path: str, partition_col: str = "date", dealt: bool = True) -> None:
    """Replace the partitions in ``merged``, rows that were derived from the same partitions or start a new table."""
    merged.write.mode("overwrite").parquet(_pending(path))
    finish_merge(merged.sparkSession, path, partition_col, dealt)


def finish_merge(spark: SparkSession, path: str, partition_col: str = "date", dealt: bool = True) -> None:
    """Put merged rows in place that a stopped run has stored but not finished placing."""
    pending = _pending(path)
    if path_exists(spark, f"{pending}/_SUCCESS") and not path_exists(spark, f"{pending}/_placed"):
        write_by_date(spark.read.parquet(pending), path, partition_col, dealt)
        touch(spark, f"{pending}/_placed")


def _pending(path: str) -> str:
    return f"{path.rstrip('/')}-pending"


def read_by_date(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_history(spark: SparkSession, path: str, as_of: str | None = None) -> DataFrame:
    """The stored history, optionally as it stood at the end of ``as_of``.

    The date filter prunes partitions, so a snapshot reads only its dates.
    """
    finish_merge(spark, path)
    df = read_by_date(spark, path, HISTORY_SCHEMA)
    if as_of is not None:
        df = df.where(F.col("date") <= F.lit(as_of).cast("date"))
    return df.select("symbol", "date", "close", "volume", "dayoff")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a first write to ``path`` has finished."""
    return path_exists(spark, f"{path}/_SUCCESS")


def partitions_for(spark: SparkSession, path: str, keys: DataFrame, schema: StructType | None = None,
                   partition_col: str = "date") -> DataFrame:
    """The stored rows of ``path`` whose ``partition_col`` occurs in ``keys``.

    The range of the keys, one row, prunes the partitions at the scan; the
    keys themselves select within it.
    """
    finish_merge(spark, path, partition_col)
    wanted = keys.select(partition_col).distinct()
    first, last = wanted.agg(F.min(partition_col), F.max(partition_col)).first()
    table = read_by_date(spark, path, schema)
    return table.where(F.col(partition_col).between(F.lit(first), F.lit(last))).join(wanted, partition_col, "left_semi")
