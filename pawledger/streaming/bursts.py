"""Detect litters and mass arrivals as bursts of intakes with the same species and place.

A session window would send all intakes for a common place to one task. To avoid that skew, each
micro-batch is pre-aggregated into time slots as long as the session gap, then merged only with the
stored bursts in the affected time partitions and the few that span a partition boundary.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pawledger.operators.columns import with_columns
from pawledger.operators.relational import union_by_name, aggregate_by
from pawledger.plans.trends import with_place
from pawledger.storage.partitions import PartitionedTable
from pawledger.storage.store import Store
from pawledger.streaming.running import cached, make_idempotent, start

BURSTS_TABLE = "intake_bursts"

_SCHEMA = "place string, animal_type string, first_intake timestamp_ntz, last_intake timestamp_ntz, intake_count bigint"
_BURST_KEY = ["place", "animal_type"]
_CROSS_PERIOD_PARTITION = 2**31


def start_bursts(
    store: Store,
    intakes: DataFrame,
    interval: str | None = None,
    gap_minutes: int = 60,
    period_days: int = 90,
) -> StreamingQuery:
    """Sessionize cleaned intakes by species and place into ``BURSTS_TABLE``, splitting on gaps over ``gap_minutes``.

    Single-intake bursts are stored too, since a late record may extend them; ``intake_groups`` filters them out.
    """
    gap = f"INTERVAL {gap_minutes} MINUTES"
    start_period, end_period = (
        f"floor(unix_date(date({column})) / {period_days})"
        for column in ("first_intake", "last_intake")
    )
    table = PartitionedTable(
        store,
        BURSTS_TABLE,
        _SCHEMA,
        f"IF({start_period} = {end_period}, {start_period}, {_CROSS_PERIOD_PARTITION})",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        slots = aggregate_by(
            batch,
            [
                *_BURST_KEY,
                f"(intake_datetime - TIMESTAMP_NTZ '1600-01-01 00:00:00') DIV {gap} AS slot",
            ],
            first_intake="min(intake_datetime)",
            last_intake="max(intake_datetime)",
            intake_count="count(*)",
        )
        with cached(slots):
            search_bounds = slots.selectExpr(
                f"explode(array(first_intake - {gap}, last_intake + {gap})) AS first_intake"
            )
            candidate_bursts = table.read(
                {
                    _CROSS_PERIOD_PARTITION,
                    *table.parts_of(
                        with_columns(search_bounds, last_intake="first_intake")
                    ),
                }
            )
            existing_bursts = candidate_bursts.join(
                slots.select(_BURST_KEY).distinct(), _BURST_KEY, "semi"
            )
            with cached(
                _merge_bursts(
                    union_by_name(
                        [
                            with_columns(existing_bursts, stored="true"),
                            with_columns(slots, stored="false"),
                        ]
                    ),
                    gap,
                )
            ) as changes:
                table.merge(
                    changes,
                    [*_BURST_KEY, "first_intake"],
                    delete_when="absorbed",
                    batch_id=batch_id,
                )

    intakes_with_place = (
        with_place(intakes)
        .filter("animal_type IS NOT NULL")
        .select(*_BURST_KEY, "intake_datetime")
    )
    return start(
        intakes_with_place.writeStream.foreachBatch(
            make_idempotent(table, process_batch)
        ),
        store,
        BURSTS_TABLE,
        interval,
    )


def intake_groups(store: Store, min_intakes: int = 3) -> DataFrame:
    """Return the stored bursts with at least ``min_intakes`` intakes, which indicate a litter or mass arrival."""
    return store.read(BURSTS_TABLE).filter(f"intake_count >= {min_intakes}")


def _merge_bursts(intervals: DataFrame, gap: str) -> DataFrame:
    """Merge intervals within ``gap``, returning new or updated bursts and the stored ones they replace (``absorbed``)."""
    window_spec = f"PARTITION BY {', '.join(_BURST_KEY)} ORDER BY first_intake, stored"
    previous_end = f"max(last_intake) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    intervals = with_columns(intervals, apart=f"first_intake > {previous_end} + {gap}")
    intervals = with_columns(
        intervals,
        burst=f"count_if(apart) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
    )
    bursts = aggregate_by(
        intervals,
        [*_BURST_KEY, "burst"],
        whole="struct(min(first_intake) AS first_intake, max(last_intake) AS last_intake, false AS absorbed)",
        intake_count="sum(intake_count)",
        inside="collect_list(struct(first_intake, last_intake, true AS absorbed)) FILTER (WHERE stored)",
        grown="NOT bool_and(stored)",
    )
    return bursts.filter("grown").selectExpr(
        *_BURST_KEY, "intake_count", "inline(array_append(inside, whole))"
    )
