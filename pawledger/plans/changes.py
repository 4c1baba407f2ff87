"""Change data capture (CDC) for feeds: inserts, updates and deletes.

A tracked feed records the last change applied to each row and retains deleted rows as tombstones,
so stale changes that arrive out of order can be detected and ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pawledger.functions.text import null_if_missing
from pawledger.operators.relational import latest_per_key, union_by_name, aggregate_by
from pawledger.operators.sequences import KeyedSequences
from pawledger.plans.reports import REPORTS
from pawledger.storage.scratch import materialize

CHANGE_ORDER = ("changed_at", "change_id")

# Animal join key for raw and fact rows. All missing IDs map to '', which is never a real ID.
ANIMAL_KEY_EXPR = f"coalesce({null_if_missing('animal_id')}, '') AS __animal"


def to_tracked_feed(raw: DataFrame) -> DataFrame:
    """Add change-tracking columns to a raw feed, with no changes applied yet."""
    return raw.selectExpr(
        "*",
        "cast(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS is_deleted",
    )


def get_active_rows(feed: DataFrame) -> DataFrame:
    """Return the non-deleted rows of a tracked feed, with the raw columns and ``changed_at``."""
    return feed.filter("NOT is_deleted").drop("change_id", "is_deleted")


@dataclass(frozen=True)
class FeedUpdate:
    """A pending merge: a tracked feed, its incoming changes, and the subset to upsert (``winners``)."""

    feed: DataFrame
    changes: DataFrame
    winners: DataFrame

    @classmethod
    def plan(cls, feed: DataFrame, changes: DataFrame) -> "FeedUpdate":
        """Select the latest change per row, unless the feed has already applied it or a newer one."""
        version_expr = f"struct({', '.join(CHANGE_ORDER)})"
        applied_versions = feed.filter("changed_at IS NOT NULL").selectExpr(
            "source_seq", f"{version_expr} AS applied"
        )
        latest_changes = latest_per_key(changes, ["source_seq"], CHANGE_ORDER).join(
            applied_versions, "source_seq", "left"
        )
        upserts = latest_changes.filter(
            f"applied IS NULL OR {version_expr} > applied"
        ).drop("applied")
        return cls(feed, changes, materialize(union_by_name([feed.limit(0), upserts])))

    def result(self) -> DataFrame:
        """Return the feed's active rows after applying the update."""
        return get_active_rows(
            union_by_name(
                [self.feed.join(self.winners, "source_seq", "anti"), self.winners]
            )
        )

    def touched_animals(self) -> DataFrame:
        """Return the ``__animal`` key of every version of the changed rows.

        All versions are needed because an update can change the animal ID, and an interrupted run
        may have applied a change that has since been superseded.
        """
        versions = union_by_name(
            get_active_rows(df).select("source_seq", "animal_id")
            for df in (self.feed, self.changes)
        )
        return versions.join(self.winners, "source_seq", "semi").selectExpr(
            ANIMAL_KEY_EXPR
        )

    def result_for(self, animal_keys: DataFrame) -> DataFrame:
        """Return ``result`` restricted to ``animal_keys``, which must include all of ``touched_animals``."""
        return replace(self, feed=filter_by_animals(self.feed, animal_keys)).result()


def filter_by_animals(
    df: DataFrame, animal_keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep the rows that match ``animal_keys``, or exclude them if ``how`` is ``anti``."""
    return (
        df.selectExpr("*", ANIMAL_KEY_EXPR)
        .join(animal_keys, "__animal", how)
        .drop("__animal")
    )


def diff_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two fact snapshots and return each animal's latest row with its diff ``action``."""
    row_expr = f"struct({', '.join(old_df.columns)})"
    joined_df = old_df.selectExpr(ANIMAL_KEY_EXPR, f"{row_expr} AS old").join(
        new_df.selectExpr(ANIMAL_KEY_EXPR, f"{row_expr} AS new"), "__animal", "full"
    )
    return joined_df.selectExpr(
        "inline(array(coalesce(new, old)))", _diff_action_expr("old", "new")
    )


def diff_exports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Join two sets of exported lines on each report's key and add the diff ``action``."""

    def build_key_clause(report_name: str) -> str:
        columns = StructType.fromDDL(REPORTS[report_name].schema).names
        return f"WHEN '{report_name}' THEN array({', '.join(f'cells[{columns.index(key_col)}]' for key_col in REPORTS[report_name].key)})"

    key_expr = f"CASE report {' '.join(map(build_key_clause, REPORTS))} END AS key"
    old_df, new_df = (
        df.filter("line_no > 0").selectExpr(
            "report",
            key_expr,
            f"line_no AS {prefix}_line_no",
            f"cells AS {prefix}_cells",
        )
        for prefix, df in (("old", old_df), ("new", new_df))
    )
    return old_df.join(new_df, ["report", "key"], "full").selectExpr(
        "report",
        "old_line_no",
        "new_line_no",
        "old_cells",
        "new_cells",
        _diff_action_expr("old_cells", "new_cells"),
    )


def _diff_action_expr(old_col: str, new_col: str) -> str:
    return f"""CASE
        WHEN {old_col} IS NULL THEN 'insert'
        WHEN {new_col} IS NULL THEN 'delete'
        WHEN {old_col} <=> {new_col} THEN 'unchanged'
        ELSE 'update'
    END AS action"""


def diff_monthly_intake(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two monthly intake summaries, treating a month missing from either side as 0."""
    combined_df = union_by_name(
        [
            old_df.withColumnRenamed("intake_count", "old"),
            new_df.withColumnRenamed("intake_count", "new"),
        ]
    )
    old_count = "coalesce(sum(old), 0)"
    new_count = "coalesce(sum(new), 0)"
    return aggregate_by(
        combined_df,
        ["year", "month", "animal_type"],
        old_count=old_count,
        new_count=new_count,
        difference=f"{new_count} - {old_count}",
    )


def classify_changes(
    raw: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Classify each change by its effect on its row when all changes are applied in event-time order.

    ``effect`` is ``insert``, ``correct``, ``withdraw``, ``republish`` or ``none``; a correction
    lists its ``changed_columns``. ``is_final`` marks the last change to each row.
    """
    content_expr = f"struct({', '.join(columns)}) AS content"
    deduplicated_df = latest_per_key(changes, ["change_id"], ["changed_at"])
    change_log = materialize(
        deduplicated_df.selectExpr(
            "source_seq", *CHANGE_ORDER, "is_deleted", content_expr
        )
    )
    transitions = KeyedSequences(change_log, ["source_seq"], CHANGE_ORDER).scan(
        before={"earlier": "struct(is_deleted, content)"},
        after={"later_id": "change_id"},
    )

    # Join only each row's first change to the raw feed, so frequently changed rows cause no join skew.
    first_changes = aggregate_by(
        change_log,
        ["source_seq"],
        change_id=f"min(struct({', '.join(CHANGE_ORDER)})).change_id",
    )
    initial_states = raw.join(first_changes, "source_seq").selectExpr(
        "change_id", f"struct(false AS is_deleted, {content_expr}) AS raw"
    )
    transitions = transitions.join(initial_states, "change_id", "left").selectExpr(
        "*", "coalesce(earlier, raw) AS was"
    )
    effect_expr = """CASE
        WHEN is_deleted THEN IF(NOT was.is_deleted, 'withdraw', 'none')
        WHEN was IS NULL THEN 'insert'
        WHEN was.is_deleted THEN 'republish'
        ELSE IF(content <=> was.content, 'none', 'correct')
    END"""
    changed_columns_expr = ", ".join(
        f"IF(content.{name} <=> was.content.{name}, NULL, '{name}')" for name in columns
    )
    return transitions.selectExpr(
        "change_id",
        "source_seq",
        "changed_at",
        f"{effect_expr} AS effect",
        f"IF(effect = 'correct', array_compact(array({changed_columns_expr})), array()) AS changed_columns",
        "later_id IS NULL AS is_final",
    )
