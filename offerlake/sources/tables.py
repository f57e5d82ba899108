"""Schemas and loaders for the input tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake.operators.skew import estimated_bytes
from offerlake.operators.versions import current_offers
from offerlake.session import apply_defaults, get_parallelism

SCHEMAS = {
    "searches": "search_id bigint, source string, keyword string, run_at timestamp_ntz",
    "responses": (
        "response_id bigint, search_id bigint, source string, page_no int, fetched_at timestamp_ntz,"
        " elapsed_ms int, status int, content_range string, body string"
    ),
    "retry_responses": (
        "retry_id bigint, search_id bigint, source string, page_no int, fetched_at timestamp_ntz,"
        " elapsed_ms int, status int, content_range string, body string"
    ),
    "raw_lines": "line_id bigint, source string, dt date, payload string",
    "publications": (
        "publication_id bigint, source string, dt date, started_at timestamp_ntz, written_at timestamp_ntz,"
        " published_at timestamp_ntz"
    ),
    "publication_lines": "line_id bigint, publication_id bigint, payload string",
    "offers": (
        "record_id bigint, offer_id bigint, source string, updated_at timestamp_ntz, received_at timestamp_ntz,"
        " created_at timestamp_ntz, published_at_timestamp bigint, title string, description string,"
        " employer_id bigint, offices array<struct<country_code: string, town_code: string>>, contract_type string,"
        " remote string, experience_years int, salary_min double, salary_max double, salary_period string,"
        " skills array<string>, occupation_code string"
    ),
    "closures": "closure_id bigint, offer_id bigint, closed_at timestamp_ntz",
    "employers": "employer_id bigint, employer_name string, sector string, headcount int",
    "seekers": "seeker_id bigint, wish string, skills array<string>, town_code string, radius_km int",
    "towns": (
        "town_code string, town_name string, region_name string, country_code string,"
        " latitude double, longitude double"
    ),
    "watch_terms": "term string",
}

# Below this many bytes per core, a table may have fewer row groups than the cluster has cores.
_SMALL_BYTES_PER_CORE = 32 * 1024 * 1024


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    apply_defaults(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`."""
    return [load_table(spark, data_dir, name) for name in names]


def load_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offer version log and return the current version of each offer."""
    return current_offers(load_table(spark, data_dir, "offers"))


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow to avoid starting Python workers when it is read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def spread(df: DataFrame, bytes_per_core: int = _SMALL_BYTES_PER_CORE) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work. Scans already split large inputs."""
    parallelism = get_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism)
        if estimated_bytes(df) < parallelism * bytes_per_core
        else df
    )
