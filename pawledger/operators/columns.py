"""Helpers for adding, selecting and renaming columns, including columns with data-derived names."""

from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.quoting import identifier
from pawledger.functions.text import null_if_missing
from pawledger.functions.times import parse_time, normalize_time_text


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions over the columns of ``df``."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_column_no_pushdown(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column and block predicate pushdown for filters on it.

    Catalyst pushes a filter below a projection by inlining the expression, which evaluates it
    twice. A filter cannot be pushed below the generator that produces its column.
    """
    return df.withColumn(name, F.expr(f"explode(array({expression}))"))


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Make downstream operators compile into a separate method, leaving the rows unchanged.

    Whole-stage codegen puts a chain of projections into one Java method. The JVM does not
    JIT-compile methods over 8,000 bytes, so they run several times slower. A generator starts a
    new method and still allows column pruning.
    """
    return df.selectExpr("*", "explode(array(0)) AS __break").drop("__break")


def with_parsed_timestamp(
    df: DataFrame, source_column: str, target_column: str
) -> DataFrame:
    """Parse the timestamp strings in ``source_column`` into ``target_column``. Invalid values become null."""
    return with_column_no_pushdown(
        with_columns(df, **{target_column: normalize_time_text(source_column)}),
        target_column,
        parse_time(target_column),
    )


def nullify_missing_markers(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace missing-value markers with null in every string column not listed in ``keep``."""
    should_nullify = {
        identifier(name): dtype == "string" and name not in keep
        for name, dtype in df.dtypes
    }
    return df.selectExpr(
        *(
            f"{null_if_missing(name)} AS {name}" if should_nullify[name] else name
            for name in should_nullify
        )
    )


def select_existing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order, skipping any that do not exist."""
    existing = set(df.columns)
    return df.selectExpr(*(identifier(name) for name in names if name in existing))


def add_missing_string_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null string column for each of ``names`` that is missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if not missing:
        return df
    return with_columns(
        rename_conflicting_columns(df, missing),
        **dict.fromkeys(missing, "string(NULL)"),
    )


def make_unique_names(names: Sequence[str], reserved: Iterable[str]) -> list[str]:
    """Add numeric suffixes to names that are empty or collide, ignoring case, with each other or ``reserved``."""
    used = {name.casefold() for name in reserved}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate and candidate.casefold() not in used
            )
        )
        used.add(unique_names[-1].casefold())
    return unique_names


def rename_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the columns that new columns called ``names`` would overwrite."""
    reserved = {name.casefold() for name in names}
    conflicts = [name for name in df.columns if name.casefold() in reserved]
    if not conflicts:
        return df
    rename_map = dict(
        zip(conflicts, make_unique_names(conflicts, [*df.columns, *names]))
    )
    return df.toDF(*(rename_map.get(name, name) for name in df.columns))
