"""Loading stage: populate and audit the warehouse tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from pawledger.feeds import INTAKES, Feed
from pawledger.functions.quoting import literal
from pawledger.jobs.cleaning import STAYS, clean_feeds
from pawledger.operators.relational import (
    count_table_rows,
    create_local_df,
    union_by_name,
)
from pawledger.plans import quality, warehouse
from pawledger.plans.warehouse import (
    BREED_DIM,
    CATEGORY_DIM,
    FACT,
    MONTHLY_INTAKE,
    OUTCOME_SUMMARY,
    SCHEMAS,
    SPECIES_DIM,
)
from pawledger.session import map_concurrently, run_concurrently
from pawledger.storage.store import Store

log = logging.getLogger(__name__)

LOADED_TABLES = (FACT, MONTHLY_INTAKE, OUTCOME_SUMMARY)


def create_tables(store: Store) -> None:
    """Create any of the six warehouse tables that do not exist yet, as empty tables."""
    map_concurrently(
        store.spark, lambda name: store.create(name, SCHEMAS[name]), SCHEMAS
    )


def load_fact(store: Store, stays_df: DataFrame) -> DataFrame:
    """Overwrite the fact table and log its stored row count."""
    fact_df = store.replace(FACT, warehouse.fact_animal(stays_df))
    log.info("%s: %d rows", FACT, fact_df.count())
    return fact_df


def load_warehouse(store: Store, intakes_df: DataFrame, stays_df: DataFrame) -> None:
    """Rebuild the fact table and both summary tables from the clean intakes and stays."""
    run_concurrently(
        store.spark,
        lambda: store.replace(
            OUTCOME_SUMMARY, warehouse.build_outcome_summary(load_fact(store, stays_df))
        ),
        lambda: store.replace(
            MONTHLY_INTAKE, warehouse.build_monthly_intake(intakes_df)
        ),
    )


def load_cleaned(store: Store) -> None:
    """Run ``load_warehouse`` on the stored output of the cleaning stage, then create any missing tables."""
    load_warehouse(store, store.read(INTAKES.clean_table), store.read(STAYS))
    create_tables(store)


def refresh_warehouse(store: Store, raw_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Clean the raw feeds, build stays and load the warehouse. Returns ``table_name`` and ``row_count`` per step."""
    cleaning_counts = clean_feeds(store, raw_dfs)
    load_cleaned(store)
    load_counts_df = count_table_rows(
        {name: store.read(name) for name in LOADED_TABLES}
    )
    return create_local_df(
        store.spark, cleaning_counts.items(), load_counts_df.schema
    ).union(load_counts_df)


def extend_dimension(store: Store, table: str, fact_df: DataFrame) -> DataFrame:
    """Append new fact values to a dimension, such as breeds, preserving the surrogate keys that consumers rely on."""
    store.create(table, SCHEMAS[table])
    existing_df = store.read(table)
    return store.replace(
        table, existing_df.union(warehouse.get_new_dimension_rows(fact_df, existing_df))
    )


def load_dimensions(store: Store) -> None:
    """Update all three dimension tables from the stored fact table."""
    fact_df = store.read(FACT)
    run_concurrently(
        store.spark,
        lambda: store.replace(SPECIES_DIM, warehouse.build_species_dimension(fact_df)),
        lambda: extend_dimension(store, BREED_DIM, fact_df),
        lambda: store.replace(
            CATEGORY_DIM, warehouse.build_category_dimension(fact_df)
        ),
    )


def audit_constraints(store: Store, breeds: str = BREED_DIM) -> DataFrame:
    """Count the stored rows that violate each constraint Parquet cannot enforce. Does not modify any table."""
    fact_df = store.read(FACT)
    breed_dim_df = store.read(breeds)
    checks = [
        (FACT, "not_null", quality.check_not_null(fact_df, "animal_id")),
        (
            FACT,
            "known_breed",
            quality.check_foreign_key(fact_df, "primary_breed", breed_dim_df),
        ),
    ]
    for table, rule, columns in (
        (MONTHLY_INTAKE, "primary_key", ["year", "month", "animal_type"]),
        (OUTCOME_SUMMARY, "primary_key", ["animal_type", "outcome_category"]),
        (breeds, "primary_key", ["breed_id"]),
        (breeds, "unique_value", ["primary_breed"]),
        (SPECIES_DIM, "unique_value", ["animal_type"]),
        (CATEGORY_DIM, "unique_value", ["outcome_category"]),
    ):
        checks.append((table, rule, quality.check_unique(store.read(table), columns)))
    return union_by_name(
        counts_df.selectExpr(
            f"{literal(table)} AS table_name", f"{literal(rule)} AS rule_name", "*"
        )
        for table, rule, counts_df in checks
    )
