"""Parse CSV files that each have their own header and are accepted or rejected as a whole.

Spark's CSV reader maps all files in a read to one header by position and validates per record.
Here each file is loaded as one row, with its content in ``csv_text``, and parsed with regular
expressions. The patterns never backtrack, so parsing time is linear in the file size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pawledger.functions.quoting import literal
from pawledger.functions.text import matches, regex_replace
from pawledger.operators.columns import (
    with_columns,
    with_column_no_pushdown,
    rename_conflicting_columns,
)

# A quote is special only at the start of a field, and a carriage return only before a line feed.
_BYTE_ORDER_MARK = r"(?:\A\ufeff)?+"
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^,\r\n]+|\r(?!\n))*+'
_LINE_END = r"\r?\n"
_RECORD = rf"\G{_BYTE_ORDER_MARK}(?:{_LINE_END})*+(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:{_LINE_END}|\z)"

_BLANK_FILE = f"{_BYTE_ORDER_MARK}(?:{_LINE_END})*+"
_VARIABLE_WIDTH_FILE = f"{_BYTE_ORDER_MARK}{_FIELD}(?:(?:,|{_LINE_END}){_FIELD})*+"


def read_files(spark: SparkSession, path: str | list[str], feed: str = "") -> DataFrame:
    """Read a file, directory or glob as one row per file: ``file_id`` (the full path), ``feed``, ``csv_text``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_id",
        f"{literal(feed)} AS feed",
        "value AS csv_text",
    )


def read_uniform_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files that share one header as string columns, adding ``file_id`` and an increasing ``record_no``.

    This uses Spark's built-in CSV reader, so files can be any size. A mismatched header raises an error.
    """
    records = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    return rename_conflicting_columns(records, ["file_id", "record_no"]).selectExpr(
        "_metadata.file_path AS file_id",
        "monotonically_increasing_id() AS record_no",
        "*",
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add the header's column ``names`` and a rejection ``reason``, which is null for valid files."""
    with_header = with_columns(
        files, names=f"regexp_extract(csv_text, {literal(_RECORD)})"
    )
    with_header = with_columns(
        with_header, names=f"IF(names != '', {_split_fields_expr('names')}, NULL)"
    )

    record_template = f"{_FIELD}(?:,{_FIELD}){{0,%1$s}}+"
    valid_file_template = literal(
        rf"\A{_BYTE_ORDER_MARK}{record_template}(?:{_LINE_END}{record_template})*+\z"
    )
    reason_expr = f"""CASE
        WHEN names IS NULL THEN IF({matches("csv_text", _BLANK_FILE)}, 'no_header', 'unclosed_quote')
        WHEN csv_text RLIKE format_string({valid_file_template}, size(names) - 1) THEN NULL
        WHEN {matches("csv_text", _VARIABLE_WIDTH_FILE)} THEN 'too_many_fields'
        ELSE 'unclosed_quote'
    END"""
    return with_column_no_pushdown(with_header, "reason", reason_expr)


def explode_lines(files: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per record with ``keep_columns``, ``record_no`` (0 for the header) and ``values``.

    File sizes can be heavily skewed, so lines are repartitioned before they are split into fields.
    """
    lines = files.selectExpr(
        *keep_columns,
        f"posexplode(regexp_extract_all(csv_text, {literal(_RECORD)})) AS (number, line)",
    )
    repartitioned = lines.repartition("file_id", "number")
    return repartitioned.selectExpr(
        *keep_columns,
        "bigint(number) AS record_no",
        f"{_split_fields_expr('line')} AS values",
    )


def get_accepted_records(validated_files: DataFrame) -> DataFrame:
    """Return the data records of files with no rejection ``reason``, with their ``names`` and ``values``."""
    return explode_lines(
        validated_files.filter("reason IS NULL"), ["file_id", "feed", "names"]
    ).filter("record_no > 0")


def _split_fields_expr(line: str) -> str:
    """Build a SQL expression that splits a CSV record into an array of unquoted fields."""
    raw_fields = f"regexp_extract_all(',' || {line}, {literal(f',({_FIELD})')})"
    quoted_pattern = rf'\A"({_QUOTED_TEXT})"'
    unescaped = (
        f"""replace(regexp_extract(field, {literal(quoted_pattern)}), '""', '"')"""
    )
    unquoted = f"""IF(startswith(field, '"'), {unescaped} || {regex_replace("field", quoted_pattern, "")}, field)"""
    return f"""IF(contains({line}, '"'), transform({raw_fields}, field -> {unquoted}), split({line}, ','))"""
