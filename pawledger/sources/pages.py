"""Parse saved paginated API responses whose bodies are JSON arrays of records."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pawledger.functions.quoting import literal
from pawledger.operators.columns import with_columns, with_column_no_pushdown

FEED_KEY = ["portal_id", "feed"]
PAGE_KEY = [*FEED_KEY, "page_offset"]
RECENCY_COLUMNS = ["fetched_at", "response_id"]

# A random token that will not occur in any response body.
_SENTINEL = uuid.uuid4().hex

# Spark's JSON parser would cast decimals to double and drop the sign of -0, so they are parsed as tagged strings.
_FLOAT_PREFIX_PATTERN = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+'
_FLOAT_PATTERN = rf"\G({_FLOAT_PREFIX_PATTERN})(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
_TAGGED_FLOAT_PATTERN = rf'"?{_SENTINEL}([^"]++)"?'

# The parser also stops after the first value and ignores trailing text. To detect this, the body is
# parsed as the first of two arrays: the second holds the sentinel and is reached only if the body is well formed.
_PARSE_BODY_EXPR = f"""from_json(
    '[' || regexp_replace(body, {literal(_FLOAT_PATTERN)}, '$1"{_SENTINEL}$2"') || ',[{{"{_SENTINEL}":null}}]]',
    'array<array<map<string, string>>>',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""


def with_records(responses: DataFrame) -> DataFrame:
    """Add ``records`` for ``explode_records``: null unless the status is 200 and the body is a JSON array of objects."""
    parsed = with_column_no_pushdown(
        responses, "records", f"IF(http_status = 200, {_PARSE_BODY_EXPR}, NULL)"
    )
    has_sentinel = f"map_contains_key(get(get(records, 1), 0), '{_SENTINEL}')"
    is_valid = (
        f"{has_sentinel} AND forall(get(records, 0), record -> record IS NOT NULL)"
    )
    return with_columns(parsed, records=f"IF({is_valid}, get(records, 0), NULL)")


def explode_records(
    pages: DataFrame, keep_columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Return one row per record with ``keep_columns``, a zero-based ``record_no``, ``names`` and ``values``.

    Strings are unchanged; numbers (with their exact digits), booleans and nested values become JSON
    text. Field order is reversed so that the last occurrence of a duplicate JSON key takes precedence.
    With ``keep_empty``, an empty page produces one row with null record columns.
    """
    generator = "posexplode_outer" if keep_empty else "posexplode"
    untagged_value = f"IF(contains(value, '{_SENTINEL}'), regexp_replace(value, {literal(_TAGGED_FLOAT_PATTERN)}, '$1'), value)"
    return pages.selectExpr(
        *keep_columns, f"{generator}(records) AS (record_no, record)"
    ).selectExpr(
        *keep_columns,
        "record_no",
        "reverse(map_keys(record)) AS names",
        f"transform(reverse(map_values(record)), value -> {untagged_value}) AS values",
    )
