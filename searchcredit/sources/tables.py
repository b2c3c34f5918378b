"""Tables written by the jobs, kept in the cluster's shared folder.

The base folder is the one the session names in ``spark.checkpoint.dir``, which
on a cluster is shared storage every executor can reach. Only a local session
with no such setting gets a fresh folder of its own, as tests do.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LOCAL_FALLBACK: dict[int, str] = {}

# Version of the written tables' layout and logic; a change gives new folders
# so that persisted stages from older code are never read as current.
TABLE_LAYOUT = "v5"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    key = id(spark)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="searchcredit-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def table_path(spark: SparkSession, source: str, name: str) -> str:
    """Where the job ``name`` keeps its table for the inputs in ``source``."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/searchcredit/{TABLE_LAYOUT}/{digest}/{name}"


def run_path(spark: SparkSession, source: str, name: str) -> str:
    """A new folder for one run's output of job ``name``, so no earlier output is overwritten."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{table_path(spark, source, name)}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    Rows are first gathered by the partition columns, so each partition gets
    about one file however many tasks produced it; adaptive execution splits a
    partition too large for one task. With ``replace_partitions`` only the
    partitions present in ``df`` are replaced (dynamic overwrite). Spark removes
    the old partitions before it moves the new ones in, so after a stop the
    same run must be repeated; it then gives the same table.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Paths of the visible files and sub-folders of a folder; none for a single file."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(root).isDirectory():
        return []
    entries = [status.getPath() for status in fs.listStatus(root)]
    return sorted(str(e) for e in entries if not e.getName().startswith(("_", ".")))


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, modification time and length of every file at ``path``; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", F.col("modificationTime").alias("modified"), "length")


def files_digest(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file at ``path`` is added, removed or rewritten."""
    row = input_files(spark, path).agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modified", "length"))
    ).first()
    return f"{row[0]}-{row[1]}"


def newest_versions(rows: DataFrame, version: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row with the highest ``version``; combined before the shuffle, so no key's history is gathered."""
    values = [c for c in rows.columns if c != version and c not in keys]
    newest = rows.groupBy(*keys).agg(F.max(F.struct(version, *values)).alias("_newest"))
    return newest.select(*keys, *(F.col("_newest")[v].alias(v) for v in values))


def partition_dir(path: str, column: str, value) -> str:
    """The folder of one partition value (NULL has Spark's default partition name)."""
    return f"{path}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def replace_partitions(df: DataFrame, path: str, column: str, replaced: Sequence, present: Sequence) -> None:
    """Make the partitions ``replaced`` of ``path`` hold exactly the rows of ``df``.

    ``present`` are the values of ``column`` that ``df`` has rows for. Those
    partitions are swapped in by dynamic overwrite; a replaced value with no
    rows has its existing partition overwritten with no rows.
    """
    spark = df.sparkSession
    write_table(df, path, partition_by=(column,), replace_partitions=True)
    have = set(present)
    empty = None
    for value in replaced:
        if value in have or not table_exists(spark, partition_dir(path, column, value)):
            continue
        if empty is None:
            empty = spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name != column]))
        empty.write.mode("overwrite").parquet(partition_dir(path, column, value))
