"""A run's key findings: selected rows from five reports, combined into one table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pawledger.functions.quoting import literal
from pawledger.operators.relational import (
    last_k,
    create_local_df,
    union_by_name,
    top_k,
    with_position,
)
from pawledger.plans.reports import REPORTS

SCHEMA = "section string, position int, animal_type string, label string, figure double, amount bigint"


@dataclass(frozen=True)
class Section:
    """A findings section: its source report, row selection and SQL expressions for the output columns."""

    report: str
    label: str
    figure: str = "NULL"
    amount: str = "NULL"
    animal_type: str = "animal_type"
    where: str = "true"
    pick: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None


SECTIONS = {
    "outcome_mix": Section(
        "outcome_distribution",
        label="outcome_category",
        figure="pct_of_type",
        amount="outcome_count",
    ),
    "recent_live_rate": Section(
        "live_outcome_rate_by_year",
        label="string(year)",
        figure="live_outcome_rate_pct",
        amount="floor(live_outcome_rate_pct / 5)",
        where="animal_type = 'Dog'",
        pick=partial(last_k, k=6),
    ),
    "top_dog_volume": Section(
        "top_breeds_by_volume",
        label="primary_breed",
        amount="total_intakes",
        where="animal_type = 'Dog'",
        pick=partial(top_k, k=5),
    ),
    "top_dog_adoption": Section(
        "dog_breed_adoption_rate",
        label="primary_breed",
        figure="adoption_rate_pct",
        amount="total",
        animal_type="'Dog'",
        pick=partial(top_k, k=5),
    ),
    "longest_stays": Section(
        "los_by_intake_type",
        label="intake_type",
        figure="avg_los_days",
        pick=partial(top_k, k=6),
    ),
}


def key_findings(spark: SparkSession, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rows of every section whose source report is in ``reports``."""
    section_dfs = [create_local_df(spark, [], SCHEMA)]
    for name, section in SECTIONS.items():
        if section.report in reports:
            section_dfs.append(
                _build_section_rows(name, section, reports[section.report])
            )
    return union_by_name(section_dfs)


def _build_section_rows(name: str, section: Section, report: DataFrame) -> DataFrame:
    sort_order = REPORTS[section.report].order
    df = report.filter(section.where)
    if section.pick:
        df = section.pick(df, sort_order)
    return with_position(df, sort_order).selectExpr(
        f"{literal(name)} AS section",
        "position",
        f"{section.animal_type} AS animal_type",
        f"{section.label} AS label",
        f"double({section.figure}) AS figure",
        f"bigint({section.amount}) AS amount",
    )
