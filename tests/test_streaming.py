"""Tests for streaming jobs using manually staged files, including restarts and batch replays."""

from __future__ import annotations

import itertools
import shutil
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from landfall.cli import main
from landfall.sources.code_lists import CodeLists
from landfall.streaming.counts import DailyPortCounts, SlidingDestinationCounts
from landfall.streaming.load import QualityMonitor, StarLoad
from landfall.streaming.runner import watch_folder
from landfall.streaming.visitors import EntrySessions, OpenStays
from tests.comparison import collect_sorted
from tests.made_up import AUGUST, FEBRUARY, JANUARY, arrival, write_folder


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that lands rows as a file and runs a new job instance on unread files."""
    input_dir = tmp_path / "watched"
    file_counter = itertools.count()
    input_dir.mkdir()
    code_lists = CodeLists.from_tables(spark, write_folder(tmp_path / "lists"))

    def land_and_run(job_class, *rows):
        if rows:
            write_folder(tmp_path / "next", arrivals=rows)
            input_file = input_dir / f"{next(file_counter)}.parquet"
            shutil.copy(tmp_path / "next" / "arrivals.parquet", input_file)
        job = job_class(
            spark,
            watch_folder(spark, str(input_dir), code_lists),
            str(tmp_path / "out"),
        )
        job.start().awaitTermination()
        return job

    return land_and_run


def test_only_newer_source_files_close_or_reopen_a_stay(feed):
    def get_open_stay_files(*rows):
        return [row.source_file for row in feed(OpenStays, *rows).result().collect()]

    assert get_open_stay_files(arrival(depdate=None)) == [JANUARY]
    assert get_open_stay_files(arrival(source_file=FEBRUARY)) == []
    assert get_open_stay_files(arrival(depdate=None)) == []
    assert get_open_stay_files(arrival(depdate=-1, source_file=AUGUST)) == [AUGUST]


def test_late_arriving_row_merges_two_sessions(feed):
    assert (
        feed(EntrySessions, arrival(arrdate=20454), arrival(arrdate=20514))
        .result()
        .count()
        == 2
    )
    sessions_df = feed(
        EntrySessions, arrival(arrdate=20484), arrival(arrdate=20545)
    ).result()
    assert collect_sorted(sessions_df) == [
        (500, date(2016, 1, 1), date(2016, 3, 1), 3),
        (500, date(2016, 4, 1), date(2016, 4, 1), 1),
    ]


def test_duplicates_in_later_batches_add_no_fact_or_calendar_rows(feed):
    feed(StarLoad, arrival(), arrival(cicid=2, arrdate=21000))
    job = feed(StarLoad, arrival(), arrival(cicid=3), arrival(source_file=FEBRUARY))
    saved_rows = collect_sorted(job.result().select("cicid", "source_file"))
    assert saved_rows == [(1, JANUARY), (1, FEBRUARY), (2, JANUARY), (3, JANUARY)]
    assert job.warehouse.calendar.read().count() == 2
    main(["check", job.output_dir])


def count_shuffled_rows(plan) -> int:
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_batches_are_processed_incrementally_and_deduplicated_before_shuffle(
    spark, tmp_path
):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    data = watch_folder(
        spark, str(input_dir), CodeLists.from_tables(spark, write_folder(tmp_path))
    )
    job = SlidingDestinationCounts(spark, data, str(tmp_path / "out"))
    shuffle_counts = []
    query = job.start("50 milliseconds")
    try:
        for batch in range(10):
            rows = [arrival(cicid=200 * batch + n) for n in range(200)] + [
                arrival(cicid=-1)
            ] * 5000
            write_folder(tmp_path / "next", arrivals=rows)
            (tmp_path / "next" / "arrivals.parquet").rename(
                input_dir / f"{batch}.parquet"
            )
            while not any(
                p.batchId == batch and p.numInputRows for p in query.recentProgress
            ):
                query.processAllAvailable()
            plan = query._jsq.streamingQuery().lastExecution().executedPlan()
            shuffle_counts.append(count_shuffled_rows(plan))
        input_counts = [p.numInputRows for p in query.recentProgress if p.numInputRows]
    finally:
        query.stop()
    assert input_counts == [5200] * 10 and shuffle_counts == [201] * 10
    assert {row.arrival_count for row in job.result().collect()} == {2001}


@pytest.mark.parametrize(
    ("job_class", "measure", "expected"),
    [
        (StarLoad, "count(*)", 2),
        (QualityMonitor, "sum(rows_seen)", 3),
        (DailyPortCounts, "sum(entry_count)", 2),
        (SlidingDestinationCounts, "sum(arrival_count)", 14),
        (OpenStays, "count(*)", 1),
        (EntrySessions, "sum(entry_days)", 2),
    ],
)
def test_batch_replay_is_idempotent_when_failure_follows_save(
    feed, job_class, measure, expected
):
    class FailAfterSaveJob(job_class):
        def save(self, batch_df, batch_id):
            super().save(batch_df, batch_id)
            raise RuntimeError("lost before the batch was committed")

    feed(job_class, arrival())
    with pytest.raises(StreamingQueryException):
        feed(FailAfterSaveJob, arrival(), arrival(cicid=2, admnum=501, depdate=None))
    assert feed(job_class).result().selectExpr(measure).first()[0] == expected
