"""Where jobs read their input tables and keep what they store.

Input tables live in one folder as ``<name>.parquet``.  Jobs that store a table
(history, facts, warehouse targets, stream state) write under the session's
shared checkpoint folder, ``spark.checkpoint.dir``, which on a cluster is a
distributed file system every executor can reach.  Nothing here falls back to a
machine-local temporary folder: a session without that setting is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(root, name))


def table_parts(spark: SparkSession, root: str, name: str, rows: int) -> int:
    """How many parts to deal a table's rows into: one for so many rows, and at least one a core.

    A part then stays as small in a large table as in a small one, whatever the session's number of shuffle partitions
    and however well the table's files are compressed.  Parquet keeps the number of rows apart from them.
    """
    return max(spark.sparkContext.defaultParallelism, read_table(spark, root, name).count() // rows + 1)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stored tables and stream checkpoints "
            "need a shared folder (sparkContext.setCheckpointDir or the "
            "spark.checkpoint.dir setting)"
        )
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/bourse/{name}-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, for a result that
    several steps use: it is computed once, and a lost executor does not lose it."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file through Hadoop's file system API."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def place_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished file to ``target`` in one step, in place of a file of that name."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    files = target.getFileSystem(conf)
    files.mkdirs(target.getParent())
    if not files.exists(target) and files.rename(source, target):
        return
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(source, target, options)


def files_like(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern with ``*``, in order."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    return sorted(f.getPath().toString() for f in p.getFileSystem(conf).globStatus(p) or [])


def run_steps(spark: SparkSession, path: str, steps: Mapping[str, Callable[[], object]]) -> None:
    """Run ``steps`` in order and record each finished one under ``path``.

    A run that stopped is taken up after its last finished step; once all steps are finished, the next call starts a new
    run.  The step that a stop interrupts is repeated, so each must leave the same tables when it runs twice.
    """
    runs = len(files_like(spark, f"{path}/run-*"))
    if runs == 0 or all(path_exists(spark, f"{path}/run-{runs}/{name}") for name in steps):
        runs += 1
    for name, step in steps.items():
        if not path_exists(spark, f"{path}/run-{runs}/{name}"):
            step()
            touch(spark, f"{path}/run-{runs}/{name}")
