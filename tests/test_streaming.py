"""Each stream, fed in shuffled instalments with restarts and a failure, against its SQL definition."""

import random
import threading
from datetime import datetime
from pathlib import Path

import pytest

from pawledger.feeds import INTAKES
from pawledger.plans.cleaning import clean_intakes
from pawledger.queries import streams
from pawledger.queries.definitions import with_dependency_ctes, build_definition_sql
from pawledger.session import changed_settings
from pawledger.sources.tables import stream_table
from pawledger.storage.store import Store
from pawledger.streaming import bursts, ingest, long_stays, summaries
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    event,
    read_records,
    rows,
    inject_failure_after_commit,
    write_tables,
)

RAW_FEED_TABLES = ["intakes_raw", "outcomes_raw"]

# Each stream's definition, the tables it follows, and the table after whose write it is stopped.
STREAM_CASES = {
    streams.stream_land_pages: (
        "newest_page_records",
        ["feed_pages"],
        ingest.PAGE_RECORDS_TABLE,
    ),
    streams.stream_apply_changes: (
        "changed_outcomes",
        ["outcome_changes"],
        "outcomes_change_log",
    ),
    streams.stream_monthly_intake: (
        "agg_monthly_intake",
        ["intakes_raw"],
        summaries.MONTHLY_INTAKE_TABLE,
    ),
    streams.stream_live_rate_alerts: (
        "live_rate_periods",
        ["outcomes_raw"],
        summaries.LIVE_RATES_TABLE,
    ),
    streams.stream_stays: ("current_stays", RAW_FEED_TABLES, summaries.STAYS_TABLE),
    streams.stream_long_stay_alerts: (
        "long_stay_alerts",
        RAW_FEED_TABLES,
        long_stays.WATCHLIST_TABLE,
    ),
    streams.stream_group_intakes: (
        "intake_groups",
        ["intakes_raw"],
        bursts.BURSTS_TABLE,
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_micro_batch(source, target, names, instalment):
    for name in names:
        records = read_records(source, name)
        random.Random(9).shuffle(records)
        append_parquet_file(target, name, records[instalment::3])


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.__name__)
def test_batches_restarts_and_a_repeated_batch_change_nothing(
    spark, store, odd_dir, tmp_path, stream
):
    expected, followed, written = STREAM_CASES[stream]
    start = (
        {"outcomes_raw": read_records(odd_dir, "outcomes_raw")}
        if "outcome_changes" in followed
        else {}
    )
    folder = write_tables(tmp_path / "arrived", **start)

    write_micro_batch(odd_dir, folder, followed, 0)
    stream(spark, folder, store)
    write_micro_batch(odd_dir, folder, followed, 1)
    with inject_failure_after_commit(written):
        stream(spark, folder, store)
    write_micro_batch(odd_dir, folder, followed, 2)
    assert_matches_sql(
        stream(spark, folder, Store(spark, store.root)),
        odd_dir,
        build_definition_sql(expected),
    )

    if written == ingest.PAGE_RECORDS_TABLE:
        failed = "-- uses: parsed_responses\nSELECT * EXCLUDE (records) FROM parsed_responses WHERE records IS NULL"
        assert_matches_sql(
            store.read(ingest.FAILED_RESPONSES_TABLE),
            odd_dir,
            with_dependency_ctes(failed),
        )


@pytest.mark.parametrize(
    "stream",
    [
        streams.stream_land_pages,
        streams.stream_apply_changes,
        streams.stream_stays,
        streams.stream_long_stay_alerts,
        streams.stream_group_intakes,
    ],
    ids=lambda stream: stream.__name__,
)
def test_a_batch_of_one_row_reads_only_its_own_partitions(
    spark, store, small_dir, tmp_path, monkeypatch, stream
):
    followed = STREAM_CASES[stream][1]
    tables = {
        name: read_records(small_dir, name)[:150]
        for name in {*followed, "outcomes_raw"}
    }
    for record in (*tables["outcomes_raw"], *tables.get("outcome_changes", ())):
        record["source_seq"] *= ingest.ROWS_PER_BLOCK
    late = tables[followed[0]].pop()
    folder = write_tables(tmp_path / "arrived", **tables)
    stream(spark, folder, store)
    assert max(len(store.folders(name)) for name in store.tables()) > 4

    folders_read, real_read = [], Store.read

    def counting(self, name, version=None):
        if threading.current_thread() is not threading.main_thread():
            folders_read.append(len((version or self.version(name)).folders))
        return real_read(self, name, version)

    monkeypatch.setattr(Store, "read", counting)
    append_parquet_file(folder, followed[0], [late])
    stream(spark, folder, store)
    assert 1 <= max(folders_read) <= 2


def test_a_burst_grows_across_the_border_of_two_periods(spark, store, tmp_path):
    def groups_after(*times):
        append_parquet_file(
            tmp_path,
            "intakes_raw",
            [event(0, None, time, found_location="Fenby") for time in times],
        )
        return rows(
            streams.stream_group_intakes(spark, str(tmp_path), store),
            "first_intake",
            "intake_count",
        )

    assert groups_after("1970-03-31 23:00", "1970-04-01 00:40") == []
    assert groups_after("1970-03-31 23:50") == [(datetime(1970, 3, 31, 23), 3)]
    assert groups_after("1970-03-31 22:00") == [(datetime(1970, 3, 31, 22), 4)]
    assert store.read(bursts.BURSTS_TABLE).count() == 1


def test_each_streamed_intake_is_stored_once_as_clean_or_quarantined(
    spark, store, odd_dir, tmp_path
):
    for instalment in range(3):
        write_micro_batch(odd_dir, tmp_path, ["intakes_raw"], instalment)
        cleaned = streams.stream_clean_intakes(spark, str(tmp_path), store)
    assert_matches_sql(cleaned, odd_dir, build_definition_sql("clean_intakes"))

    quarantined = spark.read.parquet(ingest.get_quarantine_path(store, INTAKES)).select(
        "source_seq", "reason"
    )
    expected = "-- uses: quarantined_records\nSELECT source_seq, reason FROM quarantined_records WHERE feed = 'intakes'"
    assert_matches_sql(quarantined, odd_dir, with_dependency_ctes(expected))


def test_an_alert_comes_with_the_clock_and_goes_with_a_late_outcome(
    spark, store, tmp_path
):
    folder = write_tables(
        tmp_path / "arrived", intakes_raw=[event(1, "a", "2020-01-01")]
    )

    def alerts_after(outcome):
        append_parquet_file(folder, "outcomes_raw", [outcome])
        return rows(streams.stream_long_stay_alerts(spark, folder, store), "animal_id")

    assert alerts_after(event(1, None, "2020-01-31")) == []
    assert alerts_after(event(2, "a", "2020-01-31 00:00:00.000001")) == [("a",)]
    assert alerts_after(event(3, "a", "2020-01-31")) == []


def test_a_late_intake_unites_two_groups(spark, store, tmp_path):
    def groups_after(*times):
        append_parquet_file(
            tmp_path,
            "intakes_raw",
            [event(0, None, f"2020-01-01 {t}", found_location="Fenby") for t in times],
        )
        return rows(
            streams.stream_group_intakes(spark, str(tmp_path), store),
            "first_intake",
            "intake_count",
        )

    assert groups_after("10:00", "10:00", "12:00", "12:30", "13:00", "14:01") == [
        (datetime(2020, 1, 1, 12), 3)
    ]
    assert groups_after("11:00") == [(datetime(2020, 1, 1, 10), 6)]


def test_large_state_is_kept_on_disk_without_changing_the_session(
    spark, store, small_dir
):
    streams.stream_stays(spark, small_dir, store)
    assert list(Path(store.root).glob("_checkpoints/*/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_running_stream_outlives_its_own_clean_up(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("pawledger.storage.store.GRACE_VERSIONS", 2)
    folder = write_tables(tmp_path / "arrived")
    intakes = clean_intakes(stream_table(spark, folder, INTAKES.raw_table))
    stream = bursts.start_bursts(store, intakes, interval="100 milliseconds")
    try:
        for hour in range(15, 10, -1):
            staged = tmp_path / f"staged{hour}"
            append_parquet_file(
                staged,
                INTAKES.raw_table,
                [event(hour, None, f"2020-01-01 {hour}:00", found_location="Fenby")],
            )
            (file,) = staged.glob("*/*.parquet")
            file.rename(Path(folder) / file.relative_to(staged))
            stream.processAllAvailable()
        # A look for new files that began before the last one arrived may have ended the wait above.
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert rows(store.read(bursts.BURSTS_TABLE), "first_intake", "intake_count") == [
        (datetime(2020, 1, 1, 11), 5)
    ]
