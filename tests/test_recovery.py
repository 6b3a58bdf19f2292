"""Test job recovery from lost shuffle output, as caused by an executor failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest

from payledger.plans.catalog import all_queries, expected_sql
from tests.comparing import assert_matches_sql
from tests.odd_market import EdgeCaseDataset
from tests.rows import write_tables

POLL_SECONDS = 0.001


@contextmanager
def losing_shuffle_output(spark) -> Iterator[None]:
    """Unregister the map output of every second shuffle twice, soon after it becomes available.

    Output lost between two jobs triggers no stage retry, because the next job recomputes it in a
    new stage. The second loss then occurs during that job.
    """
    output_tracker = spark._jsc.sc().env().mapOutputTracker()
    scheduler = spark._jsc.sc().dagScheduler()
    first_stage_id = scheduler.nextStageId()
    stop_event = Event()

    def drop_outputs(shuffle_id: int) -> None:
        previous_id = None
        while not stop_event.wait(POLL_SECONDS):
            if previous_id is not None and output_tracker.getNumAvailableOutputs(
                previous_id
            ):
                output_tracker.unregisterAllMapAndMergeOutput(previous_id)
                previous_id = None
            if output_tracker.getNumAvailableOutputs(shuffle_id):
                output_tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                previous_id = shuffle_id
                shuffle_id = shuffle_id + 2

    fault_injector = Thread(
        target=drop_outputs, args=[spark._jsc.sc().newShuffleId() + 1]
    )
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
    status_tracker = spark.sparkContext.statusTracker()
    stages = map(
        status_tracker.getStageInfo, range(first_stage_id, scheduler.nextStageId())
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage had to be rerun"


@pytest.mark.parametrize(
    "name",
    ["sync_backfill", "wallet_transfer_scan", "payout_trace", "stream_revenue_windows"],
)
def test_stage_retries_do_not_change_results(spark, wide_cluster, tmp_path, name):
    data_dir = write_tables(tmp_path, EdgeCaseDataset(6).tables())
    with losing_shuffle_output(spark):
        assert_matches_sql(
            all_queries()[name](spark, data_dir), expected_sql(name), data_dir
        )
