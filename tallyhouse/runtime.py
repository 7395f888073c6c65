"""SparkSession setup and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has no TTL here, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# When enabled, Spark deletes shuffle files as soon as an action ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MATERIALISED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_TABLES: ContextVar[list[DataFrame]] = ContextVar("scratch_tables")
_SAVED_CLEANUP_SETTINGS: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_CLEANUP_LOCK = threading.Lock()


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended defaults; ``settings`` overrides them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_checkpoint_path(spark: SparkSession, name: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tallyhouse-{sc.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back, using ``session`` if given.

    The Parquet copy survives executor loss, allows downstream column pruning, and gives the planner an actual
    size instead of an estimate that compounds across iterations. It is kept until ``release_materialised``
    is called or the enclosing ``scratch_tables`` block exits. ``options`` are passed to the Parquet writer.
    """
    path = new_checkpoint_path(df.sparkSession, name)
    writer = df.write.options(**{"compression": "zstd", **(options or {})})
    writer.parquet(path, mode="errorifexists", partitionBy=list(partition_by) or None)
    materialised_df = (session or df.sparkSession).read.schema(df.schema).parquet(path)
    _MATERIALISED_PATHS[materialised_df] = path
    _SCRATCH_TABLES.get([]).append(materialised_df)
    return materialised_df


def release_materialised(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialise``. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALISED_PATHS.pop(df, None):
            spark = df.sparkSession
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(hadoop_path, True)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup. If blocks overlap across threads, the last to exit restores the original setting."""
    with _CLEANUP_LOCK:
        _SAVED_CLEANUP_SETTINGS.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP, _SAVED_CLEANUP_SETTINGS[spark].pop())


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the materialised tables and shuffle files created within the block.

    Yields a function that retains a materialised result by moving it to the enclosing scope, and returns it.
    """
    outer_tables = _SCRATCH_TABLES.get([])
    scope_tables = []

    def retain(df: DataFrame) -> DataFrame:
        scope_tables.remove(df)
        outer_tables.append(df)
        return df

    token = _SCRATCH_TABLES.set(scope_tables)
    try:
        with _eager_shuffle_cleanup(spark):
            yield retain
    finally:
        _SCRATCH_TABLES.reset(token)
        release_materialised(*scope_tables)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory, spilling to disk, for reuse within the block. Unpersist it on exit."""
    # Spark shares one cache entry between identical plans. A unique, always-true filter forces a separate entry,
    # so unpersisting it cannot evict another thread's cache.
    cached_df = df.where(F.lit(uuid.uuid4().hex).isNotNull()).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage in this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Rebalance a scan with at most one partition per core before expensive work. Larger scans are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a StructType, or return an existing StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as model weights or scores, via one Arrow table."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently, up to ``max_workers`` if set. A failure is raised after all finish."""
    scoped_actions = [partial(copy_context().run, action) for action in actions]
    with ThreadPoolExecutor(max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in scoped_actions
        ]
    return [future.result() for future in futures]
