"""Test small event histories against hand-computed results. The animals and addresses are fictional."""

import re
from datetime import date, datetime

import pytest

from pawledger.operators.relational import create_local_df
from pawledger.plans import changes, quality, shelters, strays, trends, visits
from pawledger.plans.cleaning import clean_intakes, clean_outcomes
from pawledger.plans.paging import PROGRESS_SCHEMA
from pawledger.plans.warehouse import MONTHLY_INTAKE, SCHEMAS
from pawledger.queries import analyses, inputs
from tests.support import (
    assert_same_rows,
    make_change_record,
    event,
    get_physical_plan,
    read_records,
    rows,
    table,
)


def make_clean_feeds(spark, intakes, outcomes):
    return clean_intakes(table(spark, "intakes_raw", intakes)), clean_outcomes(
        table(spark, "outcomes_raw", outcomes)
    )


def format_january_date(day):
    return f"2020-01-{day:02d}"


@pytest.fixture(scope="module")
def events(spark):
    """Build an event log for three animals.

    ``a`` is adopted after one day and readmitted two days later, ``b`` dies after two days,
    and ``c`` is adopted after four.
    """
    intakes = [
        *(
            event(seq, animal_id, format_january_date(1), sex_upon_intake="Intact Male")
            for seq, animal_id in enumerate("abc")
        ),
        event(
            3,
            "a",
            format_january_date(4),
            sex_upon_intake="Neutered Male",
            intake_type="Owner Handover",
        ),
    ]
    outcomes = [
        event(
            0,
            "a",
            format_january_date(2),
            outcome_type="Adoption",
            sex_upon_outcome="Neutered Male",
        ),
        event(
            1,
            "b",
            format_january_date(3),
            outcome_type="Died",
            sex_upon_outcome="Intact Male",
        ),
        event(
            2,
            "c",
            format_january_date(5),
            outcome_type="Adoption",
            sex_upon_outcome="Intact Male",
        ),
    ]
    return visits.build_event_log(*make_clean_feeds(spark, intakes, outcomes))


def test_animal_history(events):
    history_df = visits.animal_history(events)
    assert rows(
        history_df,
        "animal_id",
        "version_no",
        "neuter_status",
        "valid_to",
        "event_count",
    ) == [
        ("a", 1, "Intact", datetime(2020, 1, 2), 1),
        ("a", 2, "Neutered", None, 2),
        ("b", 1, "Intact", None, 2),
        ("c", 1, "Intact", None, 2),
    ]


def test_daily_census(events):
    daily_counts = [(3, 0, 3), (0, 1, 2), (0, 1, 1), (1, 0, 2), (0, 1, 1)]
    expected = [
        (date(2020, 1, day), *counts)
        for day, counts in enumerate(daily_counts, start=1)
    ]
    assert (
        rows(
            visits.daily_census(events),
            "census_date",
            "arrivals",
            "departures",
            "in_care",
        )
        == expected
    )


def test_adoption_returns(events):
    assert rows(visits.adoption_returns(events)) == [(2020, "Dog", 2, 1, 1, 50.0)]


def test_survival_curve(events):
    expected = [
        ("Dog", 1, 4, 1, 1, 0.75),
        ("Dog", 2, 2, 1, 0, 0.375),
        ("Dog", 4, 1, 1, 0, 0.0),
    ]
    assert rows(visits.survival_curve(events)) == expected


def test_outcome_incidence_curve(events):
    curve_df = visits.outcome_incidence_curve(events)
    assert rows(curve_df, "stay_days", "adoption", "died") == [
        (1, 0.25, 0.0),
        (2, 0.25, 0.375),
        (4, 0.625, 0.375),
    ]


def test_readmission_paths(events):
    assert rows(visits.readmission_paths(events)) == [
        ("Dog", "Adoption", False, None, 1, None, 50.0),
        ("Dog", "Adoption", True, "Owner Handover", 1, 2.0, 50.0),
        ("Dog", "Died", False, None, 1, None, 100.0),
    ]


def test_readmission_paths_exclude_placeholder_and_missing_ids(spark):
    ids = ["A0000000000", "a0000000000", " A0000000000\t", " ", None]
    intakes, outcomes = (
        [
            event(seq, animal_id, format_january_date(day))
            for seq, animal_id in enumerate(ids)
        ]
        for day in (2, 1)
    )
    assert visits.readmission_paths(
        visits.build_event_log(*make_clean_feeds(spark, intakes, outcomes))
    ).isEmpty()


@pytest.mark.parametrize(
    "plan",
    [visits.animal_history, visits.survival_curve, visits.outcome_incidence_curve],
)
def test_long_sequences_scan_materialized_events_instead_of_raw_feeds(
    spark, small_dir, tiny_blocks, plan
):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(plan(inputs.load_events(spark, small_dir))),
    )
    assert len(scans) > 1
    assert all("event_time" in columns for columns in scans)


def test_age_conflicts(spark):
    ages = {
        "fine": "2 years",
        "garbled": "2 yrs",
        "older": "2 months",
        "unborn": "1 year",
    }
    intakes = [
        event(seq, animal_id, format_january_date(1), age_upon_intake=age)
        for seq, (animal_id, age) in enumerate(ages.items())
    ]
    birth_dates = ["2018-01-01", "2018-01-01", "01/01/2010", "2020-01-02"]
    outcomes = [
        event(seq, animal_id, format_january_date(9), date_of_birth=dob)
        for seq, (animal_id, dob) in enumerate(zip(ages, birth_dates))
    ]
    assert rows(
        quality.find_age_conflicts(*make_clean_feeds(spark, intakes, outcomes)),
        "animal_id",
        "age_group_by_birth",
        "problem",
    ) == [
        ("garbled", "1-3 years", "age_unreadable"),
        ("older", "7+ years", "other_age_group"),
        ("unborn", None, "born_after_intake"),
    ]


def test_feed_change_effects(spark):
    original = event(1, "a", format_january_date(1), name="Pip")
    corrected = event(1, "a", format_january_date(1), name="Wob")
    change_records = [
        *(
            make_change_record(1, 1, original),
            make_change_record(2, 2, corrected),
            make_change_record(2, 2, corrected),
        ),
        *(
            make_change_record(4, 4, original),
            make_change_record(3, 3, {"source_seq": 1}, deleted=True),
        ),
        *(
            make_change_record(5, 1, event(2, "b", format_january_date(1))),
            make_change_record(6, 1, {"source_seq": 3}, deleted=True),
        ),
    ]
    raw_df = table(spark, "intakes_raw", [original])
    change_log_df = table(spark, "intake_changes", change_records)
    effects_df = changes.classify_changes(raw_df, change_log_df, ["animal_id", "name"])
    assert rows(effects_df, "change_id", "effect", "changed_columns", "is_final") == [
        (1, "none", [], False),
        (2, "correct", ["name"], False),
        (3, "withdraw", [], False),
        (4, "republish", [], True),
        (5, "insert", [], True),
        (6, "none", [], True),
    ]


def test_detects_anomalous_intake_months(spark):
    overrides = {(2018, 6): 500, (2020, 3): 149, (2020, 4): 120, (2020, 5): 59}
    counts = [
        (year, month, "Dog", overrides.get((year, month), 99))
        for year in range(2017, 2021)
        for month in range(1, 13)
    ]
    anomalies_df = trends.detect_anomalous_months(
        create_local_df(spark, counts, SCHEMAS[MONTHLY_INTAKE])
    )
    expected = [(date(2020, 3, 1), 99.0, 5.0), (date(2020, 5, 1), 99.0, -4.0)]
    assert_same_rows(
        anomalies_df.select("month_start", "usual_count", "score").collect(), expected
    )


def test_finds_failed_and_missing_portal_feeds(spark):
    states = [
        (1, "intakes", "complete"),
        (1, "outcomes", "complete"),
        (2, "intakes", "failed"),
        (2, "lost", "failed"),
    ]
    progress_df = create_local_df(
        spark, [(*state, 0, 0, 0) for state in states], PROGRESS_SCHEMA
    )
    assert rows(shelters.find_incomplete_feeds(progress_df)) == [
        (2, "intakes", "failed"),
        (2, "outcomes", "absent"),
    ]


def test_calls_match_next_intake_with_same_species_and_location(spark, tiny_blocks):
    call_details = [
        (1, " dog", "12 Elm Street, Fenby - in a ditch"),
        (3, "Dog", "12 ELM ST. in Fenby"),
        (4, "Dog", "12 Elm St, Fenby"),
        (1, "Cat", "12 Elm St, Fenby"),
        (1, "Dog", "12 Elm St, Oakby"),
        (1, "Dog", "N/A"),
    ]
    calls = [
        {
            "call_id": call_id,
            "called_at": datetime(2020, 1, day),
            "animal_type": species,
            "found_location": location,
        }
        for call_id, (day, species, location) in enumerate(call_details)
    ]
    intakes = [
        event(
            day, "a", format_january_date(day), found_location="12 Elm St in Fenby (ZQ)"
        )
        for day in (3, 9)
    ]
    intakes_df, _ = make_clean_feeds(
        spark, [*intakes, event(5, "b", format_january_date(5))], []
    )
    matched_df = strays.match_calls_to_intakes(
        table(spark, "stray_calls", calls), intakes_df
    )
    expected = [
        (0, 3, 48),
        (1, 3, 0),
        (2, 9, 120),
        (3, None, None),
        (4, None, None),
        (5, None, None),
    ]
    assert rows(matched_df, "call_id", "intake_seq", "hours_to_intake") == expected


def test_every_sample_call_appears_exactly_once(spark, data_dir):
    call_ids = rows(analyses.follow_up_stray_calls(spark, data_dir), "call_id")
    assert sorted(call_ids) == sorted(
        (row["call_id"],) for row in read_records(data_dir, "stray_calls")
    )
