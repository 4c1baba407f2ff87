"""Tests for batch job guarantees: idempotency, crash recovery, failure isolation and stable surrogate keys."""

from dataclasses import replace
from pathlib import Path

import pytest

from pawledger.feeds import FEEDS, INTAKES, OUTCOMES
from pawledger.jobs import loading, reporting, updating
from pawledger.operators.relational import create_local_df
from pawledger.plans.changes import FeedUpdate, get_active_rows
from pawledger.plans.reports import REPORTS
from pawledger.plans.warehouse import (
    BREED_DIM,
    FACT,
    OUTCOME_SUMMARY,
    SCHEMAS,
    SPECIES_DIM,
)
from pawledger.queries import inputs, warehouse
from pawledger.queries.definitions import with_dependency_ctes, build_definition_sql
from pawledger.session import changed_settings
from pawledger.sources.tables import read_table
from pawledger.storage.store import DatasetNotFoundError
from tests.support import (
    assert_matches_sql,
    make_change_record,
    event,
    make_stay_fact,
    read_records,
    rows,
    run_sql,
    inject_failure_before_commit,
    table,
)


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    return inputs.build_report_warehouse(spark, data_dir)


def read_raw_feeds(spark, folder):
    return {feed: inputs.read_raw_feed(spark, folder, feed) for feed in FEEDS}


def test_report_warehouse_contains_full_fact_table(loaded, data_dir):
    assert len(loaded.read(FACT).columns) == 31
    assert_matches_sql(loaded.read(FACT), data_dir, build_definition_sql(FACT))


def test_refresh_overwrites_existing_tables_after_failed_run(spark, store, odd_dir):
    store.replace(FACT, spark.range(3))
    with inject_failure_before_commit(OUTCOME_SUMMARY):
        loading.refresh_warehouse(store, read_raw_feeds(spark, odd_dir))
    counts = loading.refresh_warehouse(store, read_raw_feeds(spark, odd_dir))
    assert_matches_sql(counts, odd_dir, build_definition_sql("warehouse_row_counts"))
    for name in loading.LOADED_TABLES:
        assert_matches_sql(store.read(name), odd_dir, build_definition_sql(name))
    assert set(SCHEMAS) <= set(store.tables())


def test_run_queries_isolates_parse_analysis_and_runtime_errors(spark, loaded):
    run = reporting.run_queries(
        loaded,
        {
            "misspelled": "SELEC 1",
            "no table": "SELECT * FROM kennels",
            "fails on a row": "SELECT assert_true(length_of_stay_days < 9) IS NULL AS fine FROM fact_animal",
            "years": "SELECT DISTINCT year FROM agg_monthly_intake WHERE year > 2024",
        },
    )
    assert list(run.failures) == ["misspelled", "no table", "fails on a row"]
    assert rows(run.results["years"]) == [(2025,), (2026,)]
    assert rows(run.summary(spark).filter("succeeded")) == [("years", True, 2, None)]
    assert not spark.catalog.tableExists(FACT)


def test_run_queries_preserves_order_across_partitions_and_allows_duplicate_columns(
    spark, loaded
):
    expected_days = sorted(
        (days for (days,) in rows(loaded.read(FACT), "length_of_stay_days")),
        reverse=True,
    )
    statement = "SELECT length_of_stay_days AS days, 0.25D AS days FROM fact_animal ORDER BY 1 DESC"
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run = reporting.run_queries(loaded, {"longest": statement})
        assert run.results["longest"].columns == ["days", "days"]
        assert [row[0] for row in run.results["longest"].collect()] == expected_days
        lines = sorted(rows(run.lines(spark), "line_no", "cells"))
    assert lines == list(
        enumerate([["days", "days"], *([str(days), "0.3"] for days in expected_days)])
    )


def test_failed_report_is_excluded_from_next_export(spark, loaded):
    def get_exported_names():
        return {
            file.stem for file in Path(loaded.folder(reporting.EXPORTS)).glob("[!.]*")
        }

    assert not reporting.export_reports(loaded).failures
    assert get_exported_names() == set(REPORTS)
    broken_report = replace(REPORTS["seasonal_intake"], table="kennels")
    run = reporting.export_reports(loaded, REPORTS | {"seasonal_intake": broken_report})
    assert isinstance(run.failures["seasonal_intake"], DatasetNotFoundError)
    assert get_exported_names() == set(REPORTS) - {"seasonal_intake"}


def test_dashboard_skips_only_missing_report_files(store, tmp_path):
    report_file = tmp_path / "monthly_intake_trend.csv"
    report_file.write_text("year,month,animal_type,intake_count\n")
    statuses = rows(
        reporting.build_dashboard(store, str(tmp_path)), "status", "row_count"
    )
    assert statuses == [("built", 0)] + [("skipped", None)] * 5

    # Synthetic malformed exports: a wrong header, text in a numeric column, and a truncated record.
    for malformed_csv in (
        "a,b,c,d\n",
        "year,month,animal_type,intake_count\nMay,1,Dog,1\n",
        report_file.read_text() + "2020,1\n",
    ):
        report_file.write_text(malformed_csv)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            reporting.build_dashboard(store, str(tmp_path))


def test_key_findings_handles_missing_summary_table(spark, store):
    store.replace(FACT, make_stay_fact(spark, [{}]))
    assert rows(reporting.key_findings(store), "section") == [
        ("recent_live_rate",),
        ("top_dog_volume",),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_dimensions_cover_all_values_and_preserve_known_breed_ids(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    _, stays = run_sql(
        folder,
        with_dependency_ctes(
            "-- uses: fact_animal\nSELECT animal_type, primary_breed FROM fact_animal"
        ),
    )
    species = warehouse.dim_animal_type(spark, folder).collect()
    assert sorted(row.animal_type for row in species) == sorted(
        {animal_type for animal_type, _ in stays} - {None}
    )
    assert sorted(row.animal_type_id for row in species) == list(
        range(1, len(species) + 1)
    )

    known_breeds = {
        row["breed_id"]: row["primary_breed"]
        for row in read_records(folder, "known_breeds")
    }
    breeds = warehouse.dim_breed(spark, folder).collect()
    new_breeds = {row.breed_id: row.primary_breed for row in breeds if row.is_new}
    assert {
        row.breed_id: row.primary_breed for row in breeds if not row.is_new
    } == known_breeds
    assert sorted(new_breeds.values()) == sorted(
        {breed for _, breed in stays} - {None, *known_breeds.values()}
    )
    assert all(breed_id > max(known_breeds, default=0) for breed_id in new_breeds)


def test_extend_dimension_preserves_surrogate_keys_on_rerun(spark, store):
    initial_rows = rows(
        loading.extend_dimension(
            store, SPECIES_DIM, make_stay_fact(spark, [{}, {"animal_type": "Cat"}])
        )
    )
    for _ in range(2):
        extended_rows = rows(
            loading.extend_dimension(
                store, SPECIES_DIM, make_stay_fact(spark, [{}, {"animal_type": "Bat"}])
            )
        )
        assert extended_rows == [*initial_rows, (3, "Bat")]


def test_load_dimensions_drops_stale_species(spark, store):
    for spelling in ("Dgo", "Dog"):
        store.replace(FACT, make_stay_fact(spark, [{"animal_type": spelling}]))
        loading.load_dimensions(store)
    assert rows(store.read(SPECIES_DIM)) == [(1, "Dog")]


def test_audit_counts_every_row_violating_a_constraint(spark, store):
    loading.create_tables(store)
    store.replace(
        FACT,
        make_stay_fact(
            spark,
            [{"animal_id": None}, {"primary_breed": "Lop"}, {"primary_breed": None}],
        ),
    )
    store.replace(
        BREED_DIM,
        create_local_df(
            spark, [(1, "Fen Hound"), (1, "Fen Hound"), (2, None)], SCHEMAS[BREED_DIM]
        ),
    )
    assert rows(loading.audit_constraints(store).filter("violations > 0")) == [
        (BREED_DIM, "primary_key", 3, 2),
        (BREED_DIM, "unique_value", 3, 3),
        (FACT, "known_breed", 3, 1),
        (FACT, "not_null", 3, 1),
    ]


def test_incremental_batches_with_retry_match_full_rebuild(spark, store, odd_dir):
    loading.refresh_warehouse(store, read_raw_feeds(spark, odd_dir))
    for feed, raw_df in read_raw_feeds(spark, odd_dir).items():
        updating.init_tracked_feed(store, feed, raw_df)

    def apply_changes(predicate):
        updating.apply_incremental_update(
            store,
            {
                f: read_table(spark, odd_dir, f.changes_table).filter(predicate)
                for f in FEEDS
            },
        )

    apply_changes("change_id >= 150")
    with inject_failure_before_commit(updating.tracked_table_name(OUTCOMES)):
        apply_changes("change_id < 200")
    apply_changes("change_id < 200")

    for name in loading.LOADED_TABLES:
        assert_matches_sql(
            store.read(name),
            odd_dir,
            build_definition_sql(name, records="changed_records"),
        )
    outcomes_df = get_active_rows(store.read(updating.tracked_table_name(OUTCOMES)))
    expected_sql = f"-- uses: changed_outcomes\nSELECT {', '.join(outcomes_df.columns)} FROM changed_outcomes"
    assert_matches_sql(outcomes_df, odd_dir, with_dependency_ctes(expected_sql))


def test_upsert_and_restatement_apply_changes_idempotently(spark, store):
    def make_feed_dfs(get_table_name, intakes, outcomes):
        return {
            INTAKES: table(spark, get_table_name(INTAKES), intakes),
            OUTCOMES: table(spark, get_table_name(OUTCOMES), outcomes),
        }

    intake_events = [
        event(n, animal, "2020-01-01")
        for n, animal in enumerate(["back", "withdrawn", "typo", "calm"])
    ]
    outcome_events = [
        event(n, animal, "2020-01-05")
        for n, animal in enumerate(["back", "withdrawn", "fixed", "calm"])
    ]
    raw_feeds = make_feed_dfs(
        lambda feed: feed.raw_table,
        intake_events,
        [*outcome_events, event(9, "withdrawn", "2020-01-09")],
    )
    changes_by_feed = make_feed_dfs(
        lambda feed: feed.changes_table,
        [
            make_change_record(1, 1, event(7, "back", "2020-02-01")),
            make_change_record(2, 1, event(2, "fixed", "2020-01-01")),
        ],
        [
            make_change_record(1, 2, {"source_seq": 9}, deleted=True),
            make_change_record(2, 1, event(9, "withdrawn", "2020-03-01")),
        ],
    )
    loading.refresh_warehouse(store, raw_feeds)
    for feed in FEEDS:
        updating.init_tracked_feed(store, feed, raw_feeds[feed])
    updates = [
        FeedUpdate.plan(
            store.read(updating.tracked_table_name(feed)), changes_by_feed[feed]
        )
        for feed in FEEDS
    ]

    assert rows(
        updating.upsert_fact(store, *updates),
        "animal_id",
        "action",
        "length_of_stay_days",
    ) == [
        ("back", "delete", 4),
        ("calm", "unchanged", 4),
        ("fixed", "insert", 4),
        ("withdrawn", "update", 4),
    ]
    assert rows(updating.upsert_fact(store, *updates), "action") == [("unchanged",)] * 3
    assert rows(
        updating.restate_monthly_intake(store, updates[0]), "month", "difference"
    ) == [(1, 0), (2, 1)]
    assert rows(
        updating.restate_monthly_intake(store, updates[0]), "month", "difference"
    ) == [(1, 0), (2, 0)]


def test_change_superseded_after_failed_run_leaves_no_stale_rows(spark, store):
    raw_feeds = {
        INTAKES: table(spark, INTAKES.raw_table, [event(1, "a", "2020-01-01")]),
        OUTCOMES: table(
            spark,
            OUTCOMES.raw_table,
            [event(n, animal, "2020-01-05") for n, animal in enumerate("abc")],
        ),
    }
    loading.refresh_warehouse(store, raw_feeds)
    for feed in FEEDS:
        updating.init_tracked_feed(store, feed, raw_feeds[feed])

    def apply_id_corrections(*new_ids):
        corrections = [
            make_change_record(n, n, event(1, animal, "2020-01-01"))
            for n, animal in enumerate(new_ids, start=1)
        ]
        changes_by_feed = {INTAKES: corrections, OUTCOMES: []}
        updating.apply_incremental_update(
            store,
            {
                feed: table(spark, feed.changes_table, changes_by_feed[feed])
                for feed in FEEDS
            },
        )

    with inject_failure_before_commit(OUTCOME_SUMMARY):
        apply_id_corrections("b")
    apply_id_corrections("b", "c")
    assert rows(store.read(FACT), "animal_id") == [("c",)]
