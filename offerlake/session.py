"""Spark session setup shared by the CLI, tests and jobs."""

import math
import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

JOB_DEFAULTS = {
    # Duplicate keys are valid JSON; without this, one such offer would make its whole page fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Offers compress tenfold and are expensive to parse, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    # A full page exceeds 100 KB, so the default batch of 4,096 rows could use half a gigabyte per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Long texts would otherwise reach Python workers in 64 MB batches, which need many times that memory to process.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB",
    # The streaming jobs never drop late data, so their state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's defaults for these options target clusters. In local mode, one task per core is much faster.
TASK_COUNT_OPTIONS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# Target rows per task for fan-out stages. Clusters can override the default through the session option.
ROWS_PER_TASK_OPTION = "spark.offerlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000


def apply_defaults(spark: SparkSession) -> None:
    """Apply the default job configuration without overriding options set by the cluster or the user."""
    local_defaults = (
        dict.fromkeys(TASK_COUNT_OPTIONS, str(get_parallelism(spark)))
        if is_local_mode(spark)
        else {}
    )
    for key, value in (JOB_DEFAULTS | local_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    app_name: str = "offerlake", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session for the jobs. Master and resource settings come from `options` or spark-submit."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Capturing the Python call site of every expression makes plan construction four times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Backfill steps and micro-batches rerun plans with more generated classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "1000",
        **(options or {}),
    }
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    apply_defaults(spark)
    return spark


def register_pickle_by_value() -> None:
    """Pickle this package's Python functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def get_fan_out_partitions(spark: SparkSession) -> int:
    """Return the partition count for a fan-out stage, which AQE would otherwise size by its input."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed to sort or group `n_rows` with bounded rows per task, at least one per core."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_OPTION, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(get_parallelism(spark), math.ceil(n_rows / rows_per_task))


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of `spark` plus `overrides`, without affecting other jobs on `spark`."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
