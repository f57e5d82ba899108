"""Test that streaming jobs produce the same results with out-of-order rows, duplicates and replayed batches."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from offerlake.sources.files import Folder
from offerlake.sources.tables import load_table
from offerlake.sql import load_statement
from offerlake.streaming.offers import (
    DailyCounts,
    NewOffers,
    SeekerDigests,
    UpsertOffers,
)
from offerlake.streaming.replay import replay_rows
from offerlake.streaming.responses import ErrorAlerts, LandResponses, SearchCompletion
from tests.support import (
    RUN_AT,
    assert_matches_sql,
    call,
    make_offices,
    max_join_output_rows,
    offer,
    paged_call,
    run_sql,
    scratch_tables,
    write_tables,
)

# SQL statement name -> (job class, streaming source table, static lookup tables).
JOBS = {
    "stream_land_responses": (LandResponses, "responses", ["searches"]),
    "stream_search_completion": (SearchCompletion, "responses", []),
    "stream_error_alerts": (ErrorAlerts, "responses", []),
    "stream_upsert_offers": (UpsertOffers, "offers", []),
    "stream_daily_counts": (DailyCounts, "offers", []),
    "stream_seeker_digests": (SeekerDigests, "offers", ["seekers"]),
}


def crash_after_writing(job, monkeypatch):
    """Make the job fail after writing its next batch, before the batch is committed to the checkpoint."""
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        monkeypatch.undo()
        raise OSError("crash")

    monkeypatch.setattr(job, "write_batch", write_then_fail)
    return pytest.raises(StreamingQueryException, match="crash")


def move_first_batch_to_future(job):
    """Move the first batch's checkpointed timestamp into the future to simulate a clock rollback."""
    offsets_dir = Path(job.lake.path(f"_streams/{job.name}/offsets"))
    log_entry = re.sub(
        r'(?<="batchTimestampMs":)\d+',
        lambda m: str(int(m[0]) + 10**7),
        (offsets_dir / "0").read_text(),
    )
    folder = Folder(job.lake.spark, str(offsets_dir))
    folder.rename("0", ".earlier")
    folder.put("0", log_entry.encode())


@pytest.mark.parametrize("name", JOBS)
def test_job_tolerates_reordering_duplicates_crash_and_clock_rollback(
    spark, awkward_dir, lake, monkeypatch, name
):
    job_class, source_table, lookup_tables = JOBS[name]
    job = job_class(
        lake, *(load_table(spark, awkward_dir, table) for table in lookup_tables)
    )
    df = load_table(spark, awkward_dir, source_table).withColumn("arrival", F.rand(1))
    tables_before = scratch_tables(spark)
    with crash_after_writing(job, monkeypatch):
        replay_rows(job, df.where("arrival < 0.6"), "arrival", deliveries=1)
    move_first_batch_to_future(job)
    assert_matches_sql(
        replay_rows(job, df.where("arrival > 0.4"), "arrival", deliveries=1),
        awkward_dir,
        name,
        more_columns=True,
    )
    assert scratch_tables(spark) == tables_before


def test_search_completion_is_recomputed_when_page_count_grows_and_shrinks(
    spark, tmp_path, lake
):
    job, n_pages = SearchCompletion(lake), 40
    later_pages = [
        paged_call(page_no, 1, page_no, "a") for page_no in range(1, n_pages)
    ]
    for step, (calls, expected_progress) in enumerate(
        [
            (later_pages[:-1], (1, 0, 0, "waiting")),
            (
                [paged_call(100, 1, 0, "a", n_pages=n_pages)],
                (n_pages, n_pages - 1, n_pages - 1, "waiting"),
            ),
            (later_pages[-1:], (n_pages, n_pages, n_pages, "complete")),
            ([paged_call(101, 1, 0, "a", n_pages=2)], (2, 2, 2, "complete")),
        ]
    ):
        batch_df = load_table(
            spark, write_tables(tmp_path / str(step), responses=calls), "responses"
        )
        assert replay_rows(job, batch_df, "fetched_at", deliveries=1).collect() == [
            (1, *expected_progress)
        ]


def test_search_completion_skips_broadcast_join_for_small_page_counts(
    spark, tmp_path, lake
):
    calls = [paged_call(i, i, 0, "ab", n_pages=1 + i % 2) for i in range(20)]
    job = SearchCompletion(lake)
    df = load_table(spark, write_tables(tmp_path, responses=calls), "responses")
    assert (
        max_join_output_rows(
            spark, lambda: replay_rows(job, df, "fetched_at", deliveries=1)
        )
        == 0
    )
    expected = [(i, 1 + i % 2, 1, 2, ("complete", "waiting")[i % 2]) for i in range(20)]
    assert sorted(job.result().collect()) == expected


def test_offers_with_many_skills_do_not_join_seekers_without_a_shared_skill(
    spark, tmp_path, lake
):
    offers = [
        offer(
            i,
            offices=make_offices("01"),
            skills=[f"o{i}-{skill}" for skill in range(13)],
        )
        for i in range(100)
    ]
    seekers = [
        {"seeker_id": i, "town_code": "01", "skills": list(map(str, range(i % 20)))}
        for i in range(100)
    ]
    data_dir = write_tables(tmp_path, offers=offers, seekers=seekers)
    job = SeekerDigests(lake, load_table(spark, data_dir, "seekers"))
    assert (
        max_join_output_rows(
            spark, job.transform(load_table(spark, data_dir, "offers")).collect
        )
        == 0
    )


def test_digest_state_size_is_independent_of_seeker_count(
    spark, tmp_path, lake, as_if_large
):
    offers = [offer(i, offices=make_offices("01"), skills=[*"abc"]) for i in range(5)]
    seekers = [
        {"seeker_id": i, "town_code": "01", "skills": [*"abc"]} for i in range(40)
    ]
    data_dir = write_tables(tmp_path, offers=offers, seekers=seekers)
    job = SeekerDigests(lake, load_table(spark, data_dir, "seekers"))
    query = job.start(
        spark.readStream.schema(load_table(spark, data_dir, "offers").schema).parquet(
            f"{data_dir}/offers*"
        )
    )
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [
        len(offers)
    ]
    assert spark.read.parquet(*job.announcements.live_folders()).count() == len(
        offers
    ) * len(seekers)
    assert sorted(job.result().collect()) == [
        (i, RUN_AT.date(), 5, 0) for i in range(40)
    ]


def test_new_offers_are_emitted_exactly_once_after_crash_and_reingestion(
    spark, awkward_dir, lake, monkeypatch
):
    job = NewOffers(lake)
    lines_df = load_table(spark, awkward_dir, "raw_lines")
    lake.raw.land_ndjson(lines_df.where("dt < '2024-01-10'"), ["line_id"])
    with crash_after_writing(job, monkeypatch):
        job.start(lake.raw.watch()).awaitTermination()
    job.start(lake.raw.watch()).awaitTermination()
    lake.raw.land_ndjson(lines_df, ["line_id"])
    job.start(lake.raw.watch()).awaitTermination()
    assert_matches_sql(job.result(), awkward_dir, "stream_new_offers")


def test_running_new_offers_stream_does_not_read_its_own_output(
    spark, awkward_dir, lake, monkeypatch
):
    job = NewOffers(lake)
    lines_df = load_table(spark, awkward_dir, "raw_lines")
    with monkeypatch.context() as patch:
        patch.setattr(job.offers, "read", lambda: pytest.fail("The output was read."))
        query_chain = job.start(lake.raw.watch(), interval="200 milliseconds")
        try:
            for date_filter in ("dt < '2024-01-10'", "dt >= '2024-01-10'"):
                lake.raw.land_ndjson(lines_df.where(date_filter), ["line_id"])
                for query in query_chain.queries:
                    query.processAllAvailable()
        finally:
            query_chain.queries[0].stop()
            query_chain.awaitTermination()
    assert not spark.streams.active
    expected = run_sql(awkward_dir, load_statement("stream_new_offers"))
    assert sorted(row[:2] for row in job.result().collect()) == sorted(
        (*row.values(),)[:2] for row in expected
    )


def test_late_arriving_successes_retract_an_alert(spark, tmp_path, lake):
    failures = [call(i, 1, 0, "range", None, status=503) for i in range(4)]
    successes = [
        call(i, 1, 0, "range", "{}", fetched_at=RUN_AT - timedelta(minutes=1))
        for i in range(4, 9)
    ]
    responses_df = load_table(
        spark, write_tables(tmp_path, responses=failures + successes), "responses"
    )
    job = ErrorAlerts(lake)
    assert (
        replay_rows(
            job, responses_df.where("status = 503"), "fetched_at", deliveries=1
        ).count()
        == 3
    )
    assert replay_rows(job, responses_df, "fetched_at", deliveries=1).collect() == [
        ("range", RUN_AT, 4, 4)
    ]
