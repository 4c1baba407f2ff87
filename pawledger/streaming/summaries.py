"""Streaming aggregations for monthly intakes, live outcome rates and stays."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pawledger.functions.numbers import percent
from pawledger.functions.quoting import is_in
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import union_by_name, aggregate_by
from pawledger.plans.dashboard import LIVE_RATE_TARGET
from pawledger.plans.reports import PETS
from pawledger.plans.stays import LENGTH_OF_STAY_EXPR
from pawledger.plans.warehouse import build_monthly_intake
from pawledger.storage.partitions import (
    DEFAULT_BUCKETS,
    PartitionedTable,
    hash_bucket_expr,
)
from pawledger.storage.store import Store
from pawledger.streaming.running import cached, start

MONTHLY_INTAKE_TABLE = "monthly_intake_current"
LIVE_RATES_TABLE = "live_rate_periods"
STAYS_TABLE = "stays_current"


def start_monthly_intake(
    store: Store, intakes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``MONTHLY_INTAKE_TABLE``, the monthly summary of all cleaned intakes received so far."""
    return _start_overwrite_stream(
        store, MONTHLY_INTAKE_TABLE, build_monthly_intake(intakes), interval
    )


def start_live_rates(
    store: Store,
    outcomes: DataFrame,
    interval: str | None = None,
    target: float = LIVE_RATE_TARGET,
) -> StreamingQuery:
    """Maintain ``LIVE_RATES_TABLE``: dog and cat live outcome rates over 28-day windows starting each Monday."""
    # Windows are aligned to the Unix epoch (a Thursday), so a 4-day offset makes them start on Mondays.
    rates_df = aggregate_by(
        outcomes.filter(is_in("animal_type", PETS)),
        ["window(outcome_datetime, '28 days', '7 days', '4 days')", "animal_type"],
        total_outcomes="count(*)",
        live_outcomes="count_if(is_live_outcome)",
    ).selectExpr(
        "date(window.start) AS period_start",
        "animal_type",
        "total_outcomes",
        "live_outcomes",
        f"{percent('live_outcomes', 'total_outcomes')} AS live_outcome_rate_pct",
    )
    flagged_df = with_columns(
        rates_df, below_target=f"live_outcome_rate_pct < {target}"
    )
    return _start_overwrite_stream(store, LIVE_RATES_TABLE, flagged_df, interval)


def start_stays(
    store: Store,
    intakes: DataFrame,
    outcomes: DataFrame,
    interval: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain ``STAYS_TABLE``, which pairs each animal's latest cleaned intake and latest cleaned outcome.

    State holds two events per animal, partially aggregated before the shuffle. Each micro-batch
    writes only the buckets containing its animals, and deletes the stays of readmitted animals.
    """
    intake_expr = "struct(intake_datetime, source_seq AS intake_seq, animal_type, intake_type) AS intake"
    outcome_expr = "struct(outcome_datetime, source_seq AS outcome_seq, outcome_category, is_live_outcome) AS outcome"
    events_df = union_by_name(
        [
            intakes.selectExpr("animal_id", intake_expr),
            outcomes.selectExpr("animal_id", outcome_expr),
        ]
    )
    latest_df = aggregate_by(
        events_df, ["animal_id"], intake="max(intake)", outcome="max(outcome)"
    )
    stays_df = latest_df.select("animal_id", "intake.*", "outcome.*").selectExpr(
        "animal_id",
        "intake_seq",
        "outcome_seq",
        "animal_type",
        "intake_type",
        "intake_datetime",
        "outcome_datetime",
        "outcome_category",
        "is_live_outcome",
        f"{LENGTH_OF_STAY_EXPR} AS length_of_stay_days",
    )

    table = PartitionedTable(
        store, STAYS_TABLE, stays_df.schema, hash_bucket_expr(buckets, "animal_id")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.merge(
                batch_df,
                ["animal_id"],
                delete_when="length_of_stay_days IS NULL OR length_of_stay_days < 0",
            )

    return start(
        stays_df.writeStream.outputMode("update").foreachBatch(merge_batch),
        store,
        STAYS_TABLE,
        interval,
    )


def _start_overwrite_stream(
    store: Store, table_name: str, agg_df: DataFrame, interval: str | None
) -> StreamingQuery:
    """Overwrite a table on every micro-batch. Intended for small aggregates with one row per period and species."""

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        store.replace(table_name, batch_df)

    store.create(table_name, agg_df.schema)
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)
    return start(writer, store, table_name, interval)
