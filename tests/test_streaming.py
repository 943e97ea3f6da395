from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from slopeledger import open_database
from slopeledger.sources import files
from slopeledger.streaming import (
    audit_log,
    intake,
    payments,
    return_status,
    stock_levels,
    store_activity,
)
from slopeledger.streaming.arrivals import ExistingRentalState
from slopeledger.streaming.feed import read_feed
from tests.support import tables as t
from tests.support.tables import (
    END_DATE,
    NOON,
    START_DATE,
    collect_sorted_rows,
    make_feed_line,
    make_feed_rental,
    make_feed_return,
)

MIDNIGHT = datetime(2023, 1, 10)
OLD_RETURN_TIME = datetime(2023, 1, 17, 9)

# Three micro-batches of four rows. Lines and returns arrive both before and after their rentals.
FEED = t.make_feed(
    [
        make_feed_line(2, 1, 3),
        make_feed_return(2, OLD_RETURN_TIME),
        make_feed_rental(3),
        make_feed_line(3, 1, 1),
    ],
    [
        make_feed_rental(2),
        make_feed_line(2, 1, 7),
        make_feed_line(2, 2, 20),
        make_feed_line(1, 2, 1),
    ],
    [
        make_feed_return(2),
        make_feed_rental(3, END_DATE, END_DATE),
        make_feed_line(3, 2, 10**9),
        make_feed_return(1, OLD_RETURN_TIME),
    ],
)
EXPECTED_FINAL_RESULTS = {
    stock_levels.stream_stock_levels: [(1, 4, 8, 14), (2, 10**9 + 21, 21, 10 - 10**9)],
    payments.stream_payments: [(1, MIDNIGHT, 2, 150), (2, MIDNIGHT, 2, 1150)],
    audit_log.stream_audit_log: [
        (1, 2, "PAYMENT", MIDNIGHT),
        (2, 2, "RETURN", OLD_RETURN_TIME),
        (3, 3, "RENTAL", MIDNIGHT),
        (4, 3, "PAYMENT", MIDNIGHT),
        (5, 2, "RENTAL", MIDNIGHT),
        (7, 2, "PAYMENT", MIDNIGHT),
        (8, 1, "PAYMENT", MIDNIGHT),
        (9, 2, "RETURN", NOON),
        (11, 3, "PAYMENT", MIDNIGHT),
        (12, 1, "RETURN", OLD_RETURN_TIME),
    ],
    return_status.stream_return_status: [
        (2, 1, END_DATE, OLD_RETURN_TIME, "RETURNED", 2),
        (3, 1, END_DATE, None, "OVERDUE", (NOON.date() - END_DATE).days),
    ],
    store_activity.stream_store_activity: [
        (1, START_DATE, 2, 0),
        (1, OLD_RETURN_TIME.date(), 0, 2),
        (1, NOON.date(), 0, 1),
    ],
}


@pytest.fixture
def source(source_of):
    return source_of(
        employees=[t.make_employee(1)],
        equipment=[t.item(1), t.item(2)],
        rentals=[t.rental(1)],
        rental_lines=[t.line(1, 1, 2)],
        desk_feed=FEED,
    )


@pytest.mark.parametrize("job", EXPECTED_FINAL_RESULTS)
def test_job_recovers_from_failures_before_and_after_publish(
    spark, source, output, monkeypatch, job
):
    create_marker = files.create_marker
    pending_failures = ["after", "before"]

    def fail_twice_in_second_micro_batch(session, path):
        should_fail = pending_failures and path.startswith(
            f"{output.path}/_published/v000002"
        )
        failure_point = pending_failures.pop() if should_fail else None
        if failure_point != "before":
            create_marker(session, path)
        if failure_point:
            raise OSError(f"stopped {failure_point} publishing")

    monkeypatch.setattr(files, "create_marker", fail_twice_in_second_micro_batch)
    for failure_point in ("before", "after"):
        with pytest.raises(
            StreamingQueryException, match=f"stopped {failure_point} publishing"
        ):
            job(spark, source, output.path)

    assert (
        collect_sorted_rows(job(spark, source, output.path, increments=1))
        == EXPECTED_FINAL_RESULTS[job]
    )
    assert [version.number for version in output.versions()] == [1, 2, 3]
    state_suffixes = {
        file.suffix for file in Path(output.path, "_checkpoint", "state").rglob("*")
    }
    assert (
        not state_suffixes
        if job is payments.stream_payments
        else ".changelog" in state_suffixes
    )


@pytest.mark.parametrize(
    "job", [payments.stream_payments, return_status.stream_return_status]
)
def test_compacting_earlier_micro_batches_preserves_result(spark, source, output, job):
    result_df = job(spark, source, output.path, increments=5)

    assert collect_sorted_rows(result_df) == EXPECTED_FINAL_RESULTS[job]
    assert len({Path(file_path).parent for file_path in result_df.inputFiles()}) == 2


def test_micro_batch_id_ranges_are_pushed_down_to_rental_lines_scan(
    spark, source, output
):
    batch_df = spark.sql("SELECT explode(array(1L, 70000, 70001, NULL)) AS rental_id")

    lines_df = ExistingRentalState(
        open_database(spark, source), output, batch_df
    ).lines()

    plan = t.get_physical_plan(lines_df)
    assert (
        "GreaterThanOrEqual(rental_id,70000),LessThanOrEqual(rental_id,70001)" in plan
    )
    assert collect_sorted_rows(lines_df) == [(1, 1, 2)]


def test_stock_levels_update_each_micro_batch_and_ignore_late_duplicates(
    spark, source, output, tmp_path
):
    db = open_database(spark, source)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    observed_levels = []

    query = stock_levels.start(db, read_feed(spark, str(input_dir)), output.path)
    try:
        for batch_filter in ("feed_id <= 1", "feed_id <= 4", "feed_id = 2"):
            db["desk_feed"].filter(batch_filter).write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
            observed_levels.append(
                collect_sorted_rows(stock_levels.read(db, output.path))[0]
            )
    finally:
        query.stop()

    assert observed_levels == [(1, 3, 0, 7), (1, 4, 3, 9), (1, 4, 3, 9)]


def test_job_fails_when_versions_exist_without_checkpoint(spark, source, output):
    for _ in range(2):
        with output.new_version():
            pass

    with pytest.raises(StreamingQueryException, match="does not match its versions"):
        payments.stream_payments(spark, source, output.path)


def test_intake_writes_out_of_order_rows_exactly_once(
    spark, source_of, output, tmp_path
):
    rows = t.make_feed(
        [
            make_feed_rental(1),
            make_feed_line(1, 1),
            make_feed_line(1, 1, -1),
            make_feed_return(None),
        ]
    )
    feed_df = open_database(spark, source_of(desk_feed=rows * 2))["desk_feed"]
    input_dir = str(tmp_path / "inbox")

    for batch_filter in ("feed_id >= 3", "feed_id != 3"):
        feed_df.filter(batch_filter).write.mode("append").parquet(input_dir)
        query = intake.start(read_feed(spark, input_dir), output.path)
        query.processAllAvailable()
        query.stop()

    assert collect_sorted_rows(
        intake.read(spark, output.path), "feed_id", "destination"
    ) == [
        (1, "rentals"),
        (2, "rental_lines"),
        (3, "quarantine"),
        (4, "rental_log"),
    ]
