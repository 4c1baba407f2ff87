"""Full visit history per animal, unlike the fact table, which keeps only the latest stay.

An animal's cleaned intakes and outcomes form one sequence ordered by time, with ties broken by
event type (intakes first), then entry order. Null ids belong to no sequence. The placeholder id is a
skewed key of unbounded size, so this module uses ``KeyedSequences`` rather than plain windows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger.feeds import PLACEHOLDER_ID
from pawledger.functions.animals import CATEGORY_COLUMNS
from pawledger.functions.numbers import percent
from pawledger.functions.text import strip_column
from pawledger.functions.times import elapsed_days
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import (
    union_by_name,
    aggregate_by,
    with_global_aggregates,
)
from pawledger.operators.sequences import KeyedSequences
from pawledger.operators.series import fill_date_gaps
from pawledger.plans.reports import IS_ADOPTED
from pawledger.storage.scratch import materialize

EVENT_ORDER = ("event_time", "is_outcome", "source_seq")
IS_UNREGISTERED = f"animal_id IS NULL OR upper({strip_column('animal_id')}) IN ('', '{PLACEHOLDER_ID}')"

_VISIT_COLUMNS = ("animal_type", "outcome_category")


def build_event_log(intakes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Union the cleaned intakes and outcomes into a single event table."""
    shared_columns = ("animal_id", "source_seq", "animal_type", "primary_breed")
    intake_events_df = intakes.selectExpr(
        *shared_columns,
        "intake_datetime AS event_time",
        "false AS is_outcome",
        "neuter_status_intake AS neuter_status",
        "intake_type",
    )
    outcome_events_df = outcomes.selectExpr(
        *shared_columns,
        "outcome_datetime AS event_time",
        "true AS is_outcome",
        "neuter_status_outcome AS neuter_status",
        "outcome_category",
    )
    return union_by_name([intake_events_df, outcome_events_df])


def _materialize_events(events: DataFrame, *columns: str) -> DataFrame:
    """Materialize the event keys and ``columns`` so that sampling and long-sequence scans do not rerun the cleaning."""
    return materialize(events.select("animal_id", *EVENT_ORDER, *columns))


def _sequence_by_animal(events: DataFrame) -> KeyedSequences:
    return KeyedSequences(
        events.filter("animal_id IS NOT NULL"), ["animal_id"], EVENT_ORDER
    )


def pair_visits(events: DataFrame) -> DataFrame:
    """Return one visit per intake: closed if the next event is an outcome, superseded if it is an intake, else open."""
    return _build_visits(_materialize_events(events, *_VISIT_COLUMNS))


def _build_visits(events: DataFrame) -> DataFrame:
    scanned_df = _sequence_by_animal(events).scan(
        totals={"visit_no": "int(NOT is_outcome)"},
        after={"next": "struct(is_outcome, source_seq, event_time, outcome_category)"},
    )
    visits_df = with_columns(
        scanned_df.filter("NOT is_outcome"), outcome="IF(next.is_outcome, next, NULL)"
    )
    return visits_df.selectExpr(
        "source_seq AS intake_seq",
        "animal_id",
        "visit_no",
        "animal_type",
        "event_time AS intake_datetime",
        "CASE WHEN next IS NULL THEN 'open' WHEN next.is_outcome THEN 'closed' ELSE 'superseded' END AS status",
        "outcome.source_seq AS outcome_seq",
        "outcome.event_time AS outcome_datetime",
        "outcome.outcome_category AS outcome_category",
        f"{elapsed_days('event_time', 'outcome.event_time')} AS length_of_stay_days",
    )


def animal_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per animal, with a new version whenever species, breed or neuter status changes."""
    tracked_columns = ("animal_type", "primary_breed", "neuter_status")
    state_expr = f"struct({', '.join(tracked_columns)})"
    sequences = _sequence_by_animal(_materialize_events(events, *tracked_columns))
    scanned_df = sequences.scan(
        totals={"event_no": "1"},
        before={"earlier": state_expr},
        after={"next_seq": "source_seq"},
    )

    # A version's event count is derived from the event number of the next version's start, or of the animal's last event.
    boundaries_df = with_columns(
        scanned_df, starts=f"NOT earlier <=> {state_expr}"
    ).filter("starts OR next_seq IS NULL")
    versions_df = sequences.scan(
        boundaries_df,
        totals={"version_no": "int(starts)"},
        after={"border": "struct(starts, event_time, event_no)"},
    )
    return versions_df.filter("starts").selectExpr(
        "animal_id",
        "version_no",
        *tracked_columns,
        "event_time AS valid_from",
        "IF(border.starts, border.event_time, NULL) AS valid_to",
        "coalesce(border.event_no - event_no + int(NOT border.starts), 1) AS event_count",
    )


def adoption_returns(events: DataFrame) -> DataFrame:
    """Count adoptions per year and species, and how many were returned within 30 and 365 days."""
    scanned_df = _sequence_by_animal(_materialize_events(events, *_VISIT_COLUMNS)).scan(
        after={"back_at": "IF(is_outcome, NULL, event_time)"}
    )
    return_counts_df = aggregate_by(
        scanned_df.filter(IS_ADOPTED),
        ["year(event_time) AS outcome_year", "animal_type"],
        adoptions="count(*)",
        returned_30="count_if(back_at <= event_time + INTERVAL 30 DAYS)",
        returned_365="count_if(back_at <= event_time + INTERVAL 365 DAYS)",
    )
    return with_columns(
        return_counts_df, return_rate_pct=percent("returned_365", "adoptions")
    )


def readmission_paths(events: DataFrame) -> DataFrame:
    """Summarize outcomes per species and category by next intake type, if any, with the mean days to readmission.

    An outcome is included if it is the animal's last event or is followed by an intake. Blank ids and
    all variants of the placeholder id are excluded, since their next intake is a different animal.
    """
    registered_sequences = _sequence_by_animal(
        _materialize_events(
            events.filter(f"NOT ({IS_UNREGISTERED})"), *_VISIT_COLUMNS, "intake_type"
        )
    )
    scanned_df = registered_sequences.scan(
        after={"next": "struct(is_outcome, event_time, intake_type)"}
    )
    paths_df = aggregate_by(
        scanned_df.filter("is_outcome AND next.is_outcome IS NOT TRUE"),
        [
            "animal_type",
            "outcome_category",
            "next IS NOT NULL AS came_back",
            "next.intake_type AS next_intake_type",
        ],
        outcome_count="count(*)",
        avg_days_away=f"avg({elapsed_days('event_time', 'next.event_time')})",
    )
    pct_expr = percent(
        "outcome_count",
        "sum(outcome_count) OVER (PARTITION BY animal_type, outcome_category)",
    )
    return with_columns(paths_df, pct_of_category=pct_expr)


def _get_census_visits(events: DataFrame) -> DataFrame:
    """Return visits with a species that count towards occupancy, excluding superseded ones as their end time is unknown."""
    return _build_visits(events).filter(
        "status != 'superseded' AND animal_type IS NOT NULL"
    )


def daily_census(events: DataFrame) -> DataFrame:
    """Compute daily arrivals, departures and end-of-day occupancy per species."""
    movements_df = _get_census_visits(
        _materialize_events(events, *_VISIT_COLUMNS)
    ).selectExpr(
        "animal_type",
        "stack(2, date(intake_datetime), true, date(outcome_datetime), false) AS (census_date, came)",
    )
    daily_counts_df = aggregate_by(
        movements_df.filter("census_date IS NOT NULL"),
        ["census_date", "animal_type"],
        arrivals="count_if(came)",
        departures="count_if(NOT came)",
    )
    all_days_df = fill_date_gaps(
        materialize(daily_counts_df), "census_date", "1 DAY", "animal_type"
    )
    return with_columns(
        all_days_df,
        in_care="sum(arrivals - departures) OVER (PARTITION BY animal_type ORDER BY census_date)",
    )


def survival_curve(events: DataFrame, **more_counts: str) -> DataFrame:
    """Compute the Kaplan-Meier probability of still being in care after each length of stay, per species.

    Open visits are censored at the latest event in the feeds. Visits are aggregated to one row per
    length of stay before windowing. ``more_counts`` adds extra aggregates at that grain.
    """
    events = _materialize_events(events, *_VISIT_COLUMNS)
    visits_df = with_global_aggregates(
        _get_census_visits(events), events, observed_until="max(event_time)"
    )
    stay_days_expr = f"coalesce(length_of_stay_days, {elapsed_days('intake_datetime', 'observed_until')})"
    count_exprs = {
        "departures": "count_if(status = 'closed')",
        "censored": "count_if(status = 'open')",
        **more_counts,
    }
    risk_table_df = aggregate_by(
        with_columns(visits_df, stay_days=stay_days_expr),
        ["animal_type", "stay_days"],
        **count_exprs,
    ).selectExpr(
        "animal_type",
        "stay_days",
        "sum(departures + censored) OVER (PARTITION BY animal_type ORDER BY stay_days DESC) AS at_risk",
        *count_exprs,
    )
    cumulative_window = Window.partitionBy("animal_type").orderBy("stay_days")
    return risk_table_df.withColumn(
        "still_in_care",
        F.product(F.expr("1 - departures / at_risk")).over(cumulative_window),
    )


def outcome_incidence_curve(events: DataFrame) -> DataFrame:
    """Compute the Aalen-Johansen cumulative incidence of each outcome category by length of stay, per species.

    The categories are competing risks, so the six probabilities and ``still_in_care`` sum to 1.
    """
    category_count_exprs = {
        column: f"count_if(outcome_category = '{category}')"
        for category, column in CATEGORY_COLUMNS.items()
    }
    cumulative_window = "OVER (PARTITION BY animal_type ORDER BY stay_days)"
    curve_df = with_columns(
        survival_curve(events, **category_count_exprs),
        share_per_animal=f"lag(still_in_care, 1, 1) {cumulative_window} / at_risk",
    )
    incidence_exprs = (
        f"sum({column} * share_per_animal) {cumulative_window} AS {column}"
        for column in category_count_exprs
    )
    return curve_df.selectExpr(
        "animal_type", "stay_days", "still_in_care", *incidence_exprs
    )
