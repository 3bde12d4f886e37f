"""What an incremental job writes and shuffles follows its batch, and not the stored history."""

import pytest

from tarn import Hour, Lake
from tarn.operators import joins
from tarn.plans import chain, current_users, history
from tarn.session import map_concurrently
from tarn.users import RAW, SILVER
from tests.support.rows import (
    create_df,
    write_partition_files,
    make_payload,
    raw_row,
    silver_row,
)
from tests.support.spark import capture_spark_events

BATCH = [raw_row(10**6 + n, make_payload(f"user {n}", city="Bodø")) for n in range(20)]


def run_chain_on(lake, batch):
    lake.table(RAW).append(batch)
    chain.run_incremental_pipeline(lake)


JOBS = {
    current_users.upsert_current_users: current_users.reset_current_users,
    history.merge_into_history: history.rebuild_history,
    run_chain_on: chain.pass_on_hours,
}


def count_rows_written(spark, folder, job):
    """The rows that the tasks of a job wrote to files or to a shuffle."""
    tasks = [
        event["Task Metrics"]
        for event in capture_spark_events(spark, folder, job, "TaskEnd")
    ]
    written = sum(task["Output Metrics"]["Records Written"] for task in tasks)
    shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    return written + shuffled


@pytest.mark.parametrize("max_digests", [1000, 5], ids=["small batch", "large batch"])
@pytest.mark.parametrize("merge", JOBS, ids=lambda job: job.__name__)
def test_ten_times_the_history_moves_about_as_many_rows(
    spark, tmp_path, monkeypatch, merge, max_digests
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_digests)
    lakes = {
        n_users: Lake(spark, str(tmp_path / str(n_users))) for n_users in (1000, 10_000)
    }

    def build(n_users):
        rows = [silver_row(n, f"user {n}", Hour(2026, 9, 1, 0)) for n in range(n_users)]
        write_partition_files(lakes[n_users], SILVER, rows)
        JOBS[merge](lakes[n_users])

    def measure(lake):
        return count_rows_written(
            spark, lake.root, lambda: merge(lake, create_df(spark, RAW, BATCH))
        )

    map_concurrently(spark, build, lakes)
    short, long = map(measure, lakes.values())
    assert 0 < long <= 1.2 * short < 1000
