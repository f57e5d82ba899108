"""Tests comparing approximate aggregates with exact results."""

import math

import pytest

from offerlake.reports import estimates, queries
from tests.support import assert_same_rows, collect_rows, run_sql


def test_distinct_offer_counts_are_exact_within_sketch_capacity(spark, awkward_dir):
    sql = """
        SELECT d.source, dt, count(DISTINCT offer_id) FILTER (received_at::DATE = dt) AS offers_1d,
               count(DISTINCT offer_id) AS offers_28d
        FROM (SELECT DISTINCT source, received_at::DATE AS dt FROM offers) d
        JOIN offers o ON o.source = d.source AND dt - received_at::DATE BETWEEN 0 AND 27
        GROUP BY ALL"""
    assert_same_rows(
        collect_rows(queries.approx_distinct_offers(spark, awkward_dir)),
        run_sql(awkward_dir, sql),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    versions_df = spark.range(600_000).selectExpr(
        "'range' AS source",
        "id AS offer_id",
        "timestampadd(DAY, int(id % 3), TIMESTAMP_NTZ '2024-01-01') AS received_at",
    )
    baseline, with_duplicates = (
        sorted(
            estimates.approx_distinct_offers(
                estimates.daily_offer_sketches(df)
            ).collect()
        )
        for df in (versions_df, versions_df.union(versions_df).repartition(3))
    )
    assert baseline == with_duplicates
    assert [row.offers_1d for row in baseline] == pytest.approx([200_000] * 3, rel=0.03)
    assert [row.offers_28d for row in baseline] == pytest.approx(
        [200_000, 400_000, 600_000], rel=0.03
    )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, awkward_dir):
    sql = """
        SELECT source, date_trunc('week', received_at)::DATE AS week_start,
               list_sort(list((epoch_us(received_at) - epoch_us(updated_at)) / 1e6)) AS delays
        FROM (SELECT DISTINCT record_id, source, received_at, updated_at FROM offers)
        GROUP BY ALL"""
    weekly_delays = {
        (row["source"], row["week_start"]): row["delays"]
        for row in run_sql(awkward_dir, sql)
    }
    estimated = queries.approx_arrival_delay(spark, awkward_dir).collect()
    assert len(estimated) == len(weekly_delays)
    for source, week_start, n_records, *quantiles in estimated:
        delays = weekly_delays[source, week_start]
        assert n_records == len(delays)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n_records), 1)
            max_rank = min(math.ceil((probability + 0.005) * n_records), n_records)
            assert delays[min_rank - 1] <= quantile <= delays[max_rank - 1]
