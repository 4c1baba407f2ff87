"""Analyses beyond the standard reports: visits, trends, outcomes, estimates and record linkage."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.plans import (
    estimates,
    linkage,
    locations,
    outcomes,
    strays,
    trends,
    unregistered,
    visits,
)
from pawledger.queries import inputs
from pawledger.sources.tables import read_table
from pawledger.storage.store import Store


def pair_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each intake with the outcome that ended it, including repeat and open visits."""
    return visits.pair_visits(inputs.load_events(spark, data_dir))


def animal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history table with a new version of an animal for each change in species, breed or neuter status."""
    return Store.scratch(spark).replace(
        "animal_history", visits.animal_history(inputs.load_events(spark, data_dir))
    )


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals, departures and animals in care per day and species, for capacity planning."""
    return visits.daily_census(inputs.load_events(spark, data_dir))


def adoption_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adopted animals that were returned within 30 days and within a year."""
    return visits.adoption_returns(inputs.load_events(spark, data_dir))


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of still being in care by days since intake, including open visits."""
    return visits.survival_curve(inputs.load_events(spark, data_dir))


def outcome_incidence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative incidence of each outcome (adoption, transfer, etc.) by days in care."""
    return visits.outcome_incidence_curve(inputs.load_events(spark, data_dir))


def readmission_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readmission counts and time to readmission by previous outcome and next intake type."""
    return visits.readmission_paths(inputs.load_events(spark, data_dir))


def unusual_intake_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which a species' intake count is far above or below its seasonal baseline."""
    return trends.detect_anomalous_months(inputs.load_monthly_intake(spark, data_dir))


def monthly_intake_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly intake counts with a three-month moving average and year-over-year change."""
    return trends.monthly_intake_change(inputs.load_monthly_intake(spark, data_dir))


def weekday_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals and departures per weekday and hour in UTC, for staff planning."""
    return trends.weekday_hour_load(inputs.load_events(spark, data_dir))


def found_location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten found locations per year and species."""
    return trends.location_hotspots(inputs.intakes(spark, data_dir))


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV extract of outcomes by year, species, age and intake type, with all subtotals."""
    return Store.scratch(spark).replace(
        "outcome_cube", outcomes.outcome_cube(inputs.fact(spark, data_dir)), csv=True
    )


def los_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of length of stay per species and outcome category."""
    return outcomes.stay_percentiles(inputs.fact(spark, data_dir))


def sterilized_in_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of animals intact at intake that were spayed or neutered by their outcome."""
    return outcomes.sterilized_in_care(inputs.fact(spark, data_dir))


def breed_adoption_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare adoption rates across dog breeds, adjusted for age and intake type."""
    return outcomes.breed_adoption_adjusted(inputs.fact(spark, data_dir))


def case_mix_live_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly live outcome rates, standardized to the same case mix."""
    return outcomes.case_mix_live_rate(inputs.fact(spark, data_dir))


def trait_outcome_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-lift association rules between outcomes and combinations of up to three intake traits."""
    return outcomes.trait_outcome_rules(inputs.fact(spark, data_dir))


def approx_distinct_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per year and species, then estimate distinct animal counts from the sketches."""
    sketches = estimates.animal_sketches(inputs.intakes(spark, data_dir))
    return estimates.estimate_distinct_animals(
        Store.scratch(spark).replace("animal_sketches", sketches)
    )


def approx_los_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of length of stay per species and breed."""
    return estimates.estimate_stay_quantiles(inputs.fact(spark, data_dir))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations that account for at least 0.2% of all intakes, in a single pass."""
    return estimates.estimate_frequent_places(inputs.intakes(spark, data_dir))


def sample_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic, weighted 10% sample of the fact table as CSV, stratified to keep rare species and outcomes."""
    sample = estimates.stratified_sample(inputs.fact(spark, data_dir))
    return Store.scratch(spark).replace("stay_sample", sample, csv=True)


def link_reregistered_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link IDs that belong to the same animal by transitively matching identical descriptions."""
    return linkage.link_reregistered_animals(inputs.outcomes(spark, data_dir))


def breed_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar breed spellings and map each to the most frequent spelling in its cluster."""
    return linkage.cluster_breed_spellings(inputs.intakes(spark, data_dir))


def standardize_found_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each found location to a canonical form, handling abbreviations, swapped cross streets and notes."""
    return locations.standardize_locations(inputs.intakes(spark, data_dir))


def match_unregistered_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the stays of animals without a valid ID by matching on description and time."""
    return unregistered.match_visits(*inputs.load_clean_feeds(spark, data_dir))


def follow_up_stray_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stray animal call to the next intake of the same species from the same location."""
    return strays.match_calls_to_intakes(
        read_table(spark, data_dir, "stray_calls"), inputs.intakes(spark, data_dir)
    )
