"""Intake trends by time and location."""

from pyspark.sql import DataFrame

from pawledger.functions.numbers import percent
from pawledger.functions.text import place
from pawledger.functions.times import day_name, month_start
from pawledger.operators.columns import with_columns, with_column_no_pushdown
from pawledger.operators.relational import aggregate_by, with_position
from pawledger.operators.series import fill_date_gaps
from pawledger.storage.scratch import materialize

HOURS_PER_WEEK = 7 * 24


def _fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Return the monthly intake summary keyed by ``month_start``, with missing months zero-filled."""
    dated_df = monthly.selectExpr(
        f"{month_start('year', 'month')} AS month_start", "animal_type", "intake_count"
    )
    return fill_date_gaps(
        materialize(dated_df), "month_start", "1 MONTH", "animal_type"
    )


def monthly_intake_change(monthly: DataFrame) -> DataFrame:
    """Return gap-filled monthly intakes with a three-month moving average and year-over-year change."""
    window_spec = "PARTITION BY animal_type ORDER BY month_start"
    trend_df = with_columns(
        _fill_missing_months(monthly),
        avg_3mo=f"avg(intake_count) OVER ({window_spec} ROWS 2 PRECEDING)",
        prior_year_count=f"lag(intake_count, 12) OVER ({window_spec})",
    )
    return with_columns(
        trend_df,
        change_pct=percent("intake_count - prior_year_count", "prior_year_count"),
    )


def detect_anomalous_months(
    monthly: DataFrame,
    lookback_years: int = 3,
    min_change: float = 0.25,
    min_score: float = 3,
) -> DataFrame:
    """Find months whose intake count deviates from the same month's median over the previous ``lookback_years``.

    A month must differ by at least the fraction ``min_change``, which matters for common species, and
    by ``min_score`` Poisson standard deviations, which filters out noise from rare species.
    """
    same_month_window = (
        "PARTITION BY animal_type, month(month_start) ORDER BY month_start"
    )
    prior_counts_expr = f"collect_list(intake_count) OVER ({same_month_window} ROWS BETWEEN {lookback_years} PRECEDING AND 1 PRECEDING)"
    baseline_df = with_columns(
        _fill_missing_months(monthly), earlier=f"sort_array({prior_counts_expr})"
    ).filter(f"size(earlier) = {lookback_years}")
    baseline_df = with_columns(
        baseline_df,
        usual_count=f"(get(earlier, {(lookback_years - 1) // 2}) + get(earlier, {lookback_years // 2})) / 2",
    )
    scored_df = with_columns(
        baseline_df.drop("earlier"),
        score="(intake_count - usual_count) / sqrt(usual_count + 1)",
    )
    return scored_df.filter(
        f"abs(score) >= {min_score} AND abs(intake_count - usual_count) >= {min_change} * usual_count"
    )


def weekday_hour_load(events: DataFrame) -> DataFrame:
    """Count intakes and outcomes for each of the 168 hours of the week."""
    hourly_counts_df = aggregate_by(
        events,
        ["weekday(event_time) * 24 + hour(event_time) AS id"],
        intake_count="count_if(NOT is_outcome)",
        outcome_count="count_if(is_outcome)",
    )
    all_hours_df = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).join(
        hourly_counts_df, "id", "left"
    )
    return all_hours_df.fillna(0).selectExpr(
        f"{day_name('int(id DIV 24)')} AS day_name",
        "int(id % 24) AS hour_of_day",
        "intake_count",
        "outcome_count",
        "intake_count - outcome_count AS net_arrivals",
    )


def with_place(intakes: DataFrame) -> DataFrame:
    """Add a ``place`` column derived from ``found_location`` to cleaned intakes, dropping rows without one."""
    return with_column_no_pushdown(intakes, "place", place("found_location")).filter(
        "place != ''"
    )


def location_hotspots(intakes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top places by intake count for each year and species."""
    place_counts_df = aggregate_by(
        with_place(intakes).filter("animal_type IS NOT NULL"),
        ["intake_year", "animal_type", "place"],
        intake_count="count(*)",
        animal_count="count(DISTINCT animal_id)",
    )
    ranked_df = with_position(
        place_counts_df,
        ["-intake_count", "place"],
        within=["intake_year", "animal_type"],
    )
    return ranked_df.filter(f"position <= {top_n}").select(
        "intake_year",
        "animal_type",
        "position",
        "place",
        "intake_count",
        "animal_count",
    )
