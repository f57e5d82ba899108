"""Materialize intermediate tables to the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from offerlake.session import (
    get_parallelism,
    get_fan_out_partitions,
    is_local_mode,
    clone_session,
    estimate_task_count,
)

T = TypeVar("T")

_MAX_THREADS = 16


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="offerlake-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. An application's paths share a parent directory for easy cleanup."""
    return f"{shared_folder(spark)}/offerlake-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage. Unlike a checkpoint, it also allows column and partition pruning downstream, and gives
    the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_in_bounded_tasks(
    n_rows: int, transform: Callable[..., DataFrame], *dfs: DataFrame
) -> DataFrame:
    """Materialize `transform(*dfs)` with the shuffle partition count sized for `n_rows` rows.

    Spark never splits window or aggregate partitions, and it coalesces them by compressed size. Without this sizing,
    a transform that fans out its input would process more rows per task as the input grows.
    """
    spark = dfs[0].sparkSession
    n_tasks = estimate_task_count(spark, n_rows)
    if n_tasks == get_parallelism(spark):
        return materialize(transform(*dfs))
    options = {
        "spark.sql.shuffle.partitions": str(
            max(n_tasks, get_fan_out_partitions(spark))
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = clone_session(spark, options)
    return _bind_to_session(
        spark, materialize(transform(*(_bind_to_session(session, df) for df in dfs)))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that a small job does not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _bind_to_session(session: SparkSession, rows: DataFrame) -> DataFrame:
    # A union inherits the session of its left side. The optimizer then prunes that side because it is empty.
    return (
        session.range(0).limit(0).drop("id").unionByName(rows, allowMissingColumns=True)
    )
