"""Session helpers: where a job writes its intermediate tables, and a local session for scripts.

Intermediate tables go under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_RUN_ID = uuid.uuid4().hex[:12]
_MEMO: dict[tuple, object] = {}
_MEMO_LOCK = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets one only for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinerank-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one intermediate table of this run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cinerank-{_RUN_ID}/{name}-{uuid.uuid4().hex[:8]}"


def stream_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder where a stream over ``source`` keeps its output and progress from run to run."""
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    return f"{root}/cinerank-streams/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def table_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file behind a table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    files = []
    while found.hasNext():
        file = found.next()
        files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return files


def table_version(spark: SparkSession, folder: str, tables: tuple[str, ...] = ("ratings", "movies")) -> str:
    """A digest of the files behind the tables of a folder: their paths, sizes and modification times."""
    files = [file for table in tables for file in table_files(spark, f"{folder}/{table}.parquet")]
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()


def materialize(df: DataFrame, name: str, partition_by: str | list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the start of the job) and gives later stages column pruning and
    partition pruning on the written table.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    writer = df.write.mode("error").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    # With its schema, as an empty partitioned table has no file to tell it.
    return spark.read.schema(df.schema).parquet(path)


def materialize_buckets(
    df: DataFrame, name: str, key: str, buckets: int, partition_by: str | None = None, sort_by: str | None = None
) -> DataFrame:
    """Write ``df`` as ``materialize`` does, in ``buckets`` hash buckets of ``key``.

    Spark knows how the rows lie, so grouping by ``key``, and joining tables
    with equally many buckets on it, moves no rows.  They are sorted by ``sort_by``,
    or else by ``key``: columns that repeat along that order take little space.
    """
    spark = df.sparkSession
    writer = df.repartition(buckets, key).write.format("parquet").mode("error")
    writer = writer.option("compression", "zstd").bucketBy(buckets, key).sortBy(sort_by or key)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    table = f"cinerank_{name}_{uuid.uuid4().hex}"
    writer.option("path", work_path(spark, name)).saveAsTable(table)
    return spark.table(table).select(*df.columns)


def memoize(spark: SparkSession, name: str, folder: str, build: Callable[[], T]) -> T:
    """Build a value once per Spark application and state of the tables in ``folder`` (e.g. a fitted model).

    A table that grew or changed is another input, so results never come from old rows.
    """
    full = (spark.sparkContext.applicationId, name, folder, table_version(spark, folder))
    with _MEMO_LOCK:
        if full in _MEMO:
            return _MEMO[full]
    value = build()
    with _MEMO_LOCK:
        _MEMO.setdefault(full, value)
        return _MEMO[full]


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cinerank") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
