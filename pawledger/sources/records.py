"""Convert variable-schema records, stored as parallel ``names`` and ``values`` arrays, into columns."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pawledger.feeds import FEEDS, RECORD_COLUMNS
from pawledger.functions.quoting import literal, is_in
from pawledger.operators.columns import make_unique_names

IS_KNOWN_FEED = is_in("feed", (feed.name for feed in FEEDS))


def field_value(name: str) -> str:
    """Build a SQL expression for the value of the first field named exactly ``name``, or null if absent."""
    return f"get(values, int(array_position(names, {literal(name)})) - 1)"


def extra_fields_expr(known_names: Sequence[str]) -> str:
    """Build a SQL expression that serializes the fields not in ``known_names`` as JSON."""
    extra_fields = f"filter(arrays_zip(names, values), field -> NOT {is_in('field.names', known_names)})"
    return (
        f"to_json(transform({extra_fields}, field -> map(field.names, field.values)))"
    )


def collect_field_names(sources: DataFrame) -> dict[str | None, list[str]]:
    """Collect the distinct field names per feed, standard columns first. Unknown feeds are grouped under ``None``.

    ``sources`` holds pages or files with ``feed`` and ``names`` columns.
    """
    distinct_fields = sources.selectExpr(
        f"IF({IS_KNOWN_FEED}, feed, NULL) AS feed", "explode(names) AS name"
    ).distinct()
    positions = {name: position for position, name in enumerate(RECORD_COLUMNS)}
    names_by_feed = defaultdict(list)
    for feed, name in sorted(
        distinct_fields.collect(),
        key=lambda row: (positions.get(row.name, len(positions)), row.name),
    ):
        names_by_feed[feed].append(name)
    return names_by_feed


def fields_to_columns(
    records: DataFrame, keep_columns: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` plus one column per field name.

    An unknown name gets a numeric suffix if it is already in use or differs from a standard column only in case.
    """
    extra_names = iter(
        make_unique_names(
            [name for name in field_names if name not in RECORD_COLUMNS],
            [*keep_columns, *RECORD_COLUMNS],
        )
    )
    column_names = [
        name if name in RECORD_COLUMNS else next(extra_names) for name in field_names
    ]
    return records.selectExpr(*keep_columns, *map(field_value, field_names)).toDF(
        *keep_columns, *column_names
    )
