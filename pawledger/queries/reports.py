"""Queries for the standard reports, report exports, chart datasets and key findings."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.jobs import reporting
from pawledger.plans import dashboard, reports
from pawledger.plans.reports import REPORTS
from pawledger.queries import inputs
from pawledger.reports_sql import load_statements


def monthly_intake_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intake counts per month and species from 2018 onward."""
    return REPORTS["monthly_intake_trend"].run(
        inputs.load_monthly_intake(spark, data_dir)
    )


def monthly_intake_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly intake trend with a three-row rolling total per species."""
    rolling = reports.monthly_intake_rolling(
        inputs.load_monthly_intake(spark, data_dir)
    )
    return REPORTS["monthly_intake_trend"].sort(rolling)


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outcome category's share of outcomes within each species."""
    return REPORTS["outcome_distribution"].run(
        inputs.load_outcome_summary(spark, data_dir)
    )


def los_by_intake_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean length of stay per intake type and species.

    Only stays of up to two years and groups with at least 50 such stays are included.
    """
    return REPORTS["los_by_intake_type"].run(inputs.fact(spark, data_dir))


def los_by_intake_type_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, minimum and maximum length of stay per intake type and species."""
    return REPORTS["los_by_intake_type"].sort(
        reports.los_by_intake_type_range(inputs.fact(spark, data_dir))
    )


def top_breeds_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common dog and cat breeds."""
    return reports.top_breeds_by_volume(inputs.fact(spark, data_dir))


def dog_breed_adoption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 dog breeds by adoption rate, among breeds with at least 100 dogs."""
    return reports.dog_breed_adoption_rate(inputs.fact(spark, data_dir))


def seasonal_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dog and cat intake counts per calendar month, aggregated across all years."""
    return REPORTS["seasonal_intake"].run(inputs.fact(spark, data_dir))


def live_outcome_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly live outcome rate for dogs and cats from 2015 to 2025."""
    return REPORTS["live_outcome_rate_by_year"].run(inputs.fact(spark, data_dir))


def named_vs_unnamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes and mean length of stay (up to one year) for animals with and without a name at intake."""
    return REPORTS["named_vs_unnamed"].run(inputs.fact(spark, data_dir))


def dash_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the monthly time series of dog and cat intakes."""
    return dashboard.monthly_series(
        reports.monthly_intake_trend(inputs.load_monthly_intake(spark, data_dir))
    )


def dash_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for dog and cat counts, pivoted by outcome category."""
    return dashboard.outcome_matrix(
        reports.outcome_distribution(inputs.load_outcome_summary(spark, data_dir))
    )


def dash_live_rate_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the yearly live outcome rate against the 90% target."""
    return dashboard.live_rate_target(
        reports.live_outcome_rate_by_year(inputs.fact(spark, data_dir))
    )


def dash_top_dog_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for up to 15 dog breeds among the 20 most common breeds."""
    return dashboard.top_dog_breeds(top_breeds_by_volume(spark, data_dir))


def dash_adoption_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the highest dog breed adoption rates, bucketed at a 50% threshold."""
    return dashboard.adoption_bands(dog_breed_adoption_rate(spark, data_dir))


def dash_los_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for mean length of stay per intake type, pivoted into cat and dog columns."""
    return dashboard.los_matrix(
        reports.los_by_intake_type(inputs.fact(spark, data_dir))
    )


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, export the eight reports as CSV files and return their lines."""
    store = inputs.build_report_warehouse(spark, data_dir)
    reporting.export_reports(store)
    return reporting.exported_lines(store)


def run_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, run the eight reports from their SQL files and return their lines in order."""
    return reporting.run_queries(
        inputs.build_report_warehouse(spark, data_dir), load_statements()
    ).lines(spark)


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the top rows of five reports into one summary table."""
    return reporting.key_findings(inputs.build_report_warehouse(spark, data_dir))
