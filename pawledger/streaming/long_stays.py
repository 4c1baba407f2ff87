"""Alert on intakes with no outcome by their deadline, measured against the latest event time in the feeds.

Time is bucketed into slots as long as the stay limit. An intake's deadline falls in the next slot,
so only the animal's last outcome in the intake's slot and first outcome in the next one matter.
Storing these two per animal and slot turns the lookup into a many-to-one equi-join, however many
events an ID has. The tables are partitioned by slot, so a micro-batch reads only the affected
partitions and the watchlist of intakes that are not yet due.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pawledger.operators.columns import with_columns
from pawledger.operators.relational import (
    union_by_name,
    aggregate_by,
    with_global_aggregates,
)
from pawledger.session import run_concurrently
from pawledger.storage.partitions import PartitionedTable
from pawledger.storage.store import Store
from pawledger.streaming.running import cached, start

ALERTS_TABLE = "long_stay_alerts"
WATCHLIST_TABLE = "long_stay_watchlist"
OUTCOME_SLOTS_TABLE = "long_stay_outcome_slots"
CLOCK_TABLE = "long_stay_clock"

_ALERT_SCHEMA = "intake_seq bigint, animal_id string, animal_type string, intake_datetime timestamp_ntz, due_at timestamp_ntz"
_SLOT_SCHEMA = (
    "animal_id string, slot bigint, last_here timestamp_ntz, first_next timestamp_ntz"
)
_SLOT_KEY = ["animal_id", "slot"]


def start_alerts(
    store: Store,
    events: DataFrame,
    interval: str | None = None,
    max_stay_days: int = 30,
    slots_per_partition: int = 3,
) -> StreamingQuery:
    """Maintain ``ALERTS_TABLE`` from an event stream. A late-arriving outcome within the deadline retracts its alert."""
    intake_slot_expr = _time_slot_expr("intake_datetime", max_stay_days)
    alerts_table = PartitionedTable(
        store,
        ALERTS_TABLE,
        _ALERT_SCHEMA,
        f"floor({intake_slot_expr} / {slots_per_partition})",
    )
    outcomes_table = PartitionedTable(
        store, OUTCOME_SLOTS_TABLE, _SLOT_SCHEMA, f"floor(slot / {slots_per_partition})"
    )
    store.create(WATCHLIST_TABLE, _ALERT_SCHEMA)
    store.create(CLOCK_TABLE, "event_time timestamp_ntz")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Every step is idempotent and the watchlist is updated last, so retries are safe."""
        with cached(batch):
            new_intakes = _select_intakes(batch, max_stay_days)
            new_slots = _build_outcome_slots(batch, max_stay_days)
            partitions = outcomes_table.parts_of(
                union_by_name(
                    [with_columns(new_intakes, slot=intake_slot_expr), new_slots]
                )
            )
            event_times = store.read(CLOCK_TABLE).union(batch.select("event_time"))
            merged_slots = aggregate_by(
                union_by_name([outcomes_table.read(partitions), new_slots]),
                _SLOT_KEY,
                last_here="max(last_here)",
                first_next="min(first_next)",
            )
            max_event_time_df, _ = run_concurrently(
                store.spark,
                lambda: store.replace(
                    CLOCK_TABLE,
                    aggregate_by(event_times, [], event_time="max(event_time)"),
                ),
                lambda: outcomes_table.replace(partitions, merged_slots),
            )
            pending_intakes = store.read(WATCHLIST_TABLE).join(
                new_intakes, "intake_seq", "anti"
            )
            intakes = with_columns(
                union_by_name(
                    [
                        pending_intakes,
                        new_intakes,
                        with_columns(alerts_table.read(partitions), alerted="true"),
                    ]
                ),
                slot=intake_slot_expr,
            )
            statuses = store.replace(
                "long_stay_verdicts",
                _reevaluate_alerts(
                    intakes, outcomes_table.read(partitions), max_event_time_df
                ),
            )
        alerts_table.merge(
            statuses.filter("IF(alerted, cleared, overdue)"),
            ["intake_seq"],
            delete_when="cleared",
        )
        store.replace(
            WATCHLIST_TABLE, statuses.filter("NOT overdue").select(new_intakes.columns)
        )

    projected_events = events.select(
        "animal_id", "source_seq", "animal_type", "event_time", "is_outcome"
    )
    return start(
        projected_events.writeStream.foreachBatch(process_batch),
        store,
        ALERTS_TABLE,
        interval,
    )


def _time_slot_expr(timestamp_col: str, slot_days: int) -> str:
    return f"floor(unix_date(date({timestamp_col})) / {slot_days})"


def _select_intakes(batch: DataFrame, max_stay_days: int) -> DataFrame:
    return batch.filter("NOT is_outcome AND animal_id IS NOT NULL").selectExpr(
        "source_seq AS intake_seq",
        "animal_id",
        "animal_type",
        "event_time AS intake_datetime",
        f"event_time + INTERVAL {max_stay_days} DAYS AS due_at",
    )


def _build_outcome_slots(batch: DataFrame, slot_days: int) -> DataFrame:
    outcomes = with_columns(
        batch.filter("is_outcome AND animal_id IS NOT NULL"),
        own=_time_slot_expr("event_time", slot_days),
    )
    return outcomes.selectExpr(
        "animal_id",
        "stack(2, own, event_time, NULL, own - 1, NULL, event_time) AS (slot, last_here, first_next)",
    )


def _reevaluate_alerts(
    intakes: DataFrame, outcome_slots: DataFrame, max_event_time_df: DataFrame
) -> DataFrame:
    """Add ``cleared`` and ``overdue`` flags, keeping the intakes that are already ``alerted`` or not ``cleared``."""
    statuses = with_global_aggregates(
        intakes.join(outcome_slots, _SLOT_KEY, "left"),
        max_event_time_df,
        clock="max(event_time)",
    ).selectExpr(
        *intakes.columns,
        "(last_here >= intake_datetime OR first_next <= due_at) IS TRUE AS cleared",
        "due_at < clock AS overdue",
    )
    return statuses.filter("alerted OR NOT cleared")
