"""Replay of historical data through a streaming job, split into several incremental deliveries.

The job stops after each delivery and restarts from its checkpoint, simulating scheduled runs.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.sources.files import Folder
from offerlake.streaming.job import StreamJob

DELIVERIES = 3


def replay_rows(
    job: StreamJob, df: DataFrame, arrival_col: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay `df` through a Parquet file source in `arrival_col` order, and return the job's result."""
    spark = job.lake.spark
    root = job.lake.path(f"_inboxes/{job.name}")
    staging_dir = uuid.uuid4().hex
    with_delivery = df.withColumn(
        "delivery",
        F.format_string("%04d", _assign_delivery(df, arrival_col, deliveries)),
    )
    with_delivery.write.partitionBy("delivery").parquet(f"{root}/{staging_dir}")
    inbox = Folder(spark, root)
    Folder(spark, f"{root}/arrived").create()
    for delivery_dir in inbox.find(f"{staging_dir}/delivery=*"):
        inbox.rename(delivery_dir, f"arrived/{delivery_dir.replace('/delivery=', '-')}")
        stream = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(f"{root}/arrived")
        )
        job.start(stream).awaitTermination()
    return job.result()


def replay_days(
    job: StreamJob, lines: DataFrame, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay `lines` through the raw zone in batches of whole days, oldest first, and return the job's result."""
    raw_zone = job.lake.raw
    delivery_index = _assign_delivery(lines, "dt", deliveries)
    for i in range(deliveries):
        raw_zone.land_ndjson(lines.where(delivery_index == i), ["line_id"])
        job.start(raw_zone.watch()).awaitTermination()
    return job.result()


def _assign_delivery(df: DataFrame, arrival_col: str, deliveries: int) -> Column:
    """Return each row's delivery index, bucketing `arrival_col` into consecutive ranges with similar row counts."""
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        df.agg(
            F.percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    data_type = df.schema[arrival_col].dataType
    return sum(
        (
            (F.col(arrival_col) > F.lit(bound).cast(data_type)).cast("int")
            for bound in upper_bounds[:-1]
        ),
        F.lit(0),
    )
