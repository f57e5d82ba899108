"""Entry points that run the monitoring jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.monitoring import consistency, health, losses
from offerlake.sources.tables import load_table, load_tables


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's daily calls, failures, throttling, retries, volume and latency."""
    return health.feed_health_daily(load_table(spark, data_dir, "responses"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed calls for each feed."""
    return health.feed_outages(load_table(spark, data_dir, "responses"))


def pagination_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each multi-page search's results changed during pagination."""
    return consistency.pagination_drift(load_table(spark, data_dir, "responses"))


def rerun_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offers added or removed in each rerun of a search."""
    return consistency.rerun_diff(
        *load_tables(spark, data_dir, "searches", "responses")
    )


def check_server_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers that the feeds returned outside the requested day or country."""
    return consistency.check_server_filters(
        *load_tables(spark, data_dir, "searches", "responses")
    )


def late_offer_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late offers missed by ingesting only the previous day, and compute the lookback needed to capture them."""
    return losses.late_offer_loss(load_table(spark, data_dir, "offers"))


def landing_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily raw zone volumes, flagging those that are missing or unusually low or high."""
    return losses.landing_volume_alerts(load_table(spark, data_dir, "raw_lines"))
