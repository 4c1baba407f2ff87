"""Model queries. Predictive models are trained on earlier years and score the later ones."""

from pyspark.sql import DataFrame, SparkSession

from pawledger.models import forecast, regression, segments, species
from pawledger.queries import inputs


def predict_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each animal's adoption probability from intake-time features, for intakes from 2024 onward."""
    return regression.predict_adoption(inputs.fact(spark, data_dir))


def predict_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each animal's length of stay from intake-time features, for intakes from 2024 onward."""
    return regression.predict_length_of_stay(inputs.fact(spark, data_dir))


def live_outcome_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how having a name, species, age, intake type and condition each relate to a live outcome."""
    return regression.live_outcome_factors(inputs.fact(spark, data_dir))


def forecast_monthly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2025 monthly intakes per species from earlier years, alongside the actual counts."""
    return forecast.forecast_monthly_intake(inputs.load_monthly_intake(spark, data_dir))


def impute_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the species of intakes where it is missing and, for evaluation, of all intakes from 2024 onward."""
    return species.impute_species(inputs.intakes(spark, data_dir))


def segment_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stay to one of six segments based on age, length of stay, name and live outcome."""
    return segments.segment_stays(inputs.fact(spark, data_dir))
