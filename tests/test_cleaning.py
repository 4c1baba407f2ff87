"""Tests for feed cleaning and intake/outcome joins: schema drift, matching rules and physical plans."""

import re

import pytest

from pawledger.feeds import INTAKES, OUTCOMES
from pawledger.jobs.cleaning import QUARANTINE, quarantine_records, write_clean_feed
from pawledger.operators.columns import with_columns
from pawledger.plans.cleaning import clean_intakes, clean_outcomes
from pawledger.plans.stays import merge_stays
from pawledger.plans.warehouse import FACT_COLUMNS, fact_animal
from pawledger.queries import inputs, reports
from pawledger.session import changed_settings
from tests.support import event, get_physical_plan, rows, table

# Maps each animal ID to (intake times, outcome times, expected length of stay in days or None for no stay).
VISIT_CASES = {
    "plain": (["1/1/2020 10:00"], ["1/4/2020 9:00"], 2),
    "over midnight": (["1/1/2020 23:00"], ["1/2/2020 1:00"], 0),
    "same instant": (["1/1/2020 10:00"], ["2020-01-01T05:00:00-05:00"], 0),
    "an hour early": (["1/1/2020 12:00"], ["1/1/2020 11:00"], None),
    "two visits": (["3/1/2020", "1/1/2020"], ["3/11/2020", "1/5/2020"], 10),
    "readmitted": (["1/1/2020", "3/1/2020"], ["1/5/2020"], None),
    "two outcomes": (["1/1/2020"], ["1/5/2020", "1/21/2020"], 20),
    "newest is junk": (["1/1/2020", "junk"], ["1/5/2020"], 4),
    "still in care": (["1/1/2020"], [], None),
}


def make_raw_feeds(spark, intakes, outcomes):
    return table(spark, INTAKES.raw_table, intakes), table(
        spark, OUTCOMES.raw_table, outcomes
    )


def build_stays(intakes_df, outcomes_df):
    return merge_stays(clean_intakes(intakes_df), clean_outcomes(outcomes_df))


def test_latest_intake_pairs_with_latest_outcome(spark):
    def make_events(feed_index):
        event_times = [
            (animal_id, time)
            for animal_id, visit in VISIT_CASES.items()
            for time in visit[feed_index]
        ]
        return [
            event(seq, animal_id, time)
            for seq, (animal_id, time) in enumerate(event_times)
        ]

    stays_df = build_stays(*make_raw_feeds(spark, make_events(0), make_events(1)))
    expected = {
        animal_id: days
        for animal_id, (_, _, days) in VISIT_CASES.items()
        if days is not None
    }
    assert dict(rows(stays_df, "animal_id", "length_of_stay_days")) == expected


def test_null_ids_share_one_join_key_and_highest_source_seq_breaks_ties(spark):
    intakes = [event(2**40, "NULL", "2020-01-01"), event(9, None, "2020-01-01")]
    stays_df = build_stays(
        *make_raw_feeds(spark, intakes, [event(1, "", "2020-01-05")])
    )
    assert rows(stays_df, "animal_id", "intake_seq", "outcome_seq") == [
        (None, 2**40, 1)
    ]


def test_allows_missing_optional_columns(spark):
    intakes_df, outcomes_df = make_raw_feeds(
        spark, [event(1, "a", "2020-01-01")], [event(1, "a", "2020-01-02")]
    )
    fact_df = fact_animal(
        build_stays(
            intakes_df["source_seq", *INTAKES.required],
            outcomes_df["source_seq", *OUTCOMES.required],
        )
    )
    missing_columns = {
        "intake_type",
        "intake_condition",
        "found_location",
        "animal_type",
        "color",
        "outcome_subtype",
    }
    assert fact_df.columns == [
        name for name in FACT_COLUMNS if name not in missing_columns
    ]
    assert rows(fact_df, "name", "has_name", "length_of_stay_days") == [(None, 0, 1)]


def test_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match="lacks the columns breed"):
        clean_outcomes(table(spark, OUTCOMES.raw_table, []).drop("breed"))


def test_unknown_columns_pass_through_and_are_renamed_on_conflict(spark):
    intakes_df, outcomes_df = make_raw_feeds(
        spark,
        [event(1, "a", "2020-01-01")],
        [event(1, "a", "2020-01-02", outcome_type="Died")],
    )
    intakes_df = with_columns(
        intakes_df,
        **{"pen.no": "' 7 '", "Sex": "'m'", "outcome_type": "'planned'", "kg": "3"},
    )
    stays_df = build_stays(intakes_df, outcomes_df)
    columns = "`pen.no`", "kg", "Sex_2", "sex", "outcome_type_2", "outcome_type"
    assert rows(stays_df, *columns) == [(" 7 ", 3, "m", "Unknown", "planned", "Died")]


def test_every_raw_row_is_cleaned_or_quarantined_unmodified(spark, store):
    records = [
        event(1, None, "2020-01-01"),
        event(2, "N/A", " ", color="Oat"),
        event(3, "a", "2020-02-30"),
    ]
    intakes_df, outcomes_df = make_raw_feeds(spark, records, [])
    assert write_clean_feed(store, INTAKES, intakes_df) == {
        "intakes_raw": 3,
        "intakes_clean": 1,
    }
    for _ in range(2):
        quarantine_records(store, {INTAKES: intakes_df, OUTCOMES: outcomes_df})
    assert rows(
        store.read(QUARANTINE), "source_seq", "animal_id", "color", "reason"
    ) == [
        (2, "N/A", "Oat", "missing_datetime"),
        (3, "a", None, "invalid_datetime"),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "large_dir"])
def test_fact_plan_shuffles_once_per_feed_and_reduces_hot_keys_map_side(
    spark, request, folder
):
    plan = get_physical_plan(inputs.fact(spark, request.getfixturevalue(folder)))
    assert plan.count("Exchange") == 2
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
    assert "Python" not in plan


def test_report_scans_prune_unused_columns(spark, data_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(reports.live_outcome_rate_by_year(spark, data_dir)),
    )
    assert [re.sub(r"#\d+L?", "", scan) for scan in scans] == [
        "source_seq,animal_id,datetime,animal_type",
        "source_seq,animal_id,datetime,outcome_type",
    ]


@pytest.mark.parametrize(
    "build", [inputs.intakes, inputs.outcomes, inputs.whole_stays, inputs.fact]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, capsys, build):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        build(spark, data_dir).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
