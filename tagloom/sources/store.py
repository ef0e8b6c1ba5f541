"""Snapshots: tables written as numbered folders, never over the one being read.

The newest folder with a ``_SUCCESS`` marker is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.session import ensure_checkpoint_dir, new_run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly inside a folder."""
    fs, hpath, _ = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared run folder and read it back.

    This cuts the lineage: what follows neither repeats the work nor needs the executors that did it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- snapshots

def _snapshot_ids(spark: SparkSession, root: str) -> list[int]:
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            success = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_snapshot(spark: SparkSession, root: str) -> int | None:
    ids = _snapshot_ids(spark, root)
    return ids[-1] if ids else None


def snapshot_path(root: str, snapshot_id: int) -> str:
    return f"{root.rstrip('/')}/snapshot={snapshot_id:09d}"


def read_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The current snapshot of ``root``, or None when nothing was committed yet."""
    latest = latest_snapshot(spark, root)
    if latest is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(snapshot_path(root, latest))


def write_snapshot(
    df: DataFrame,
    root: str,
    snapshot_id: int | None = None,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> int:
    """Write ``df`` as a new snapshot of ``root`` and return its number.

    Passing an explicit ``snapshot_id`` makes the write idempotent: writing the
    same id again replaces only that not-yet-current snapshot folder.
    """
    spark = df.sparkSession
    if snapshot_id is None:
        latest = latest_snapshot(spark, root)
        snapshot_id = 0 if latest is None else latest + 1
    out = df
    if sort_by:
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(snapshot_path(root, snapshot_id))
    return snapshot_id


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage.

    Used before a result replaces the files it was computed from, and to keep
    long plans from being recomputed after a lost executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


ROWS_PER_FILE = 1_000_000


def dealt_by_size(df: DataFrame, column: str, key: str, counted: DataFrame | None = None) -> DataFrame:
    """``df`` dealt out for a write partitioned by ``column``: a small partition goes to one task, and so into
    one file, and a large one to as many as its rows need.

    ``counted`` may give rows that are cheaper to count than ``df`` and at least as many. One row for
    each partition is sent to all tasks.
    """
    files = F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).cast("int").alias("_files")
    sizes = (df if counted is None else counted).groupBy(column).agg(files)
    spread = df.join(F.broadcast(sizes), column)
    return spread.repartition(column, F.pmod(F.xxhash64(key), F.col("_files"))).select(*df.columns)
