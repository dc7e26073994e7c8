"""Session helpers: shared folders, reliable checkpoints, scoped caching and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Store streaming state on executor disks instead of the JVM heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # By default, each state store (one per partition and operator) preallocates megabytes of disk, even if near empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the row count for progress metrics costs an extra lookup on every write or delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Threads share the session config. Without a lock, one could save another's temporary override and later restore it.
_CACHE_LOCK = threading.Lock()


def session_builder() -> SparkSession.Builder:
    """Return a SparkSession builder tuned for these jobs. Job results do not depend on these settings."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Optimize skewed joins even when that adds a shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Cycles and streaming queries repeatedly run the same few hundred generated classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the Python call site costs about a dozen JVM calls per expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.appName("marketbars").config(map=settings)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's directory under `spark.checkpoint.dir`, which all executors can access.

    In local mode, this falls back to a temporary directory. On a cluster the setting is required, because
    a temporary directory would be visible to only one node.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="marketbars-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` with a checkpoint in the shared directory, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_iteration(rows: DataFrame) -> DataFrame:
    """Checkpoint one iteration of a loop and discard the plan's size estimate.

    A regular checkpoint preserves the estimate, and a join multiplies the estimates of its inputs. With a self-join in
    every iteration, the number of digits doubles each time, until the driver can no longer compute or store it.
    Adaptive query execution still selects join strategies from runtime statistics.
    """
    spark = rows.sparkSession
    checkpointed_jdf = checkpoint(rows)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.rdd(), checkpointed_jdf.schema()
        ),
        spark,
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores for expensive processing, unless it already has enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() * 2 > parallelism
        else rows.repartition(parallelism)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the context, letting adaptive query execution size the partitions.

    Cached blocks lost to an executor failure are recomputed from lineage.
    """
    cache_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with _CACHE_LOCK, configured(rows.sparkSession, cache_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that small writes do not queue behind a large one.

    Waits for all actions to finish, then returns their results in input order or raises if any failed.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
