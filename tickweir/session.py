"""Spark session helpers and the shared directory for jobs' working data."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, these timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Disabled because these two features only add overhead to plan construction and compilation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Cap on size-based task counts, unless ``spark.sql.shuffle.partitions`` is set higher.
_MAX_SIZE_BASED_TASKS = 2**14


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library's results do not depend on any of ``SETTINGS``."""
    builder = SparkSession.builder.appName("tickweir").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tickweir-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame, max_bytes: int = 32 * 2**20) -> DataFrame:
    """Add a broadcast hint if the JSON size of ``rows`` is at most ``max_bytes``; otherwise return them unchanged.

    Intended for aggregates of large tables, whose size Spark only knows after shuffling the other side of the join.
    """
    (size_bytes,) = rows.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(rows) if (size_bytes or 0) <= max_bytes else rows


@contextmanager
def configured(
    spark: SparkSession, setting: str, value: str | int | bool
) -> Iterator[None]:
    """Override a session setting for the duration of the ``with`` block."""
    previous_value = spark.conf.get(setting)
    if previous_value.lower() == str(value).lower():
        # The current value may be another thread's temporary override; restoring it would make it permanent.
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes, and unpersist on exit. Lost blocks are recomputed."""
    # Without this setting a small cached result keeps all of its shuffle partitions, and writes a file for each.
    with configured(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        True,
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile(spark: SparkSession, work: Callable[[], object]) -> Iterator[None]:
    """Run ``work`` in a background thread alongside the ``with`` block. Wait for both, and raise if either fails."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield
    future.result()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count from the size of the input files of ``rows``; return 0 if there are none."""
    return min(
        -(-_get_input_bytes(rows) // bytes_per_task),
        max(get_shuffle_partitions(rows.sparkSession), _MAX_SIZE_BASED_TASKS),
    )


def repartition_by_size(rows: DataFrame, bytes_per_task: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, with one partition for every ``bytes_per_task`` of input files.

    Intended for stages whose memory use far exceeds their input: Spark sizes tasks by compressed input size and
    would make them too large. Spark picks the partition count if the files are too small to use all cores, or if
    there are none.
    """
    spark = rows.sparkSession
    num_tasks = estimate_task_count(rows, bytes_per_task)
    if num_tasks <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*keys)
    return rows.repartition(num_tasks, *keys)


def _get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``. Uses Spark's existing file listing, so no file is opened."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        node.relation() for node in leaf_nodes if node.nodeName() == "LogicalRelation"
    )
    return sum(
        relation.sizeInBytes()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )
