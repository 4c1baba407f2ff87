"""License detection by canonical digest: texts are normalized, hashed and joined to known licenses.

Normalization follows the SPDX matching guidelines. It ignores case, whitespace, punctuation, list
numbering, copyright lines and the licensor's name, and treats equivalent spellings as equal.
Any other change in wording produces a different digest. No Python code runs on the executors.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.quoting import identifier, literal
from pawledger.llm.frames import text_column
from pawledger.llm.known_licenses import (
    LONG_LICENSE_DIGESTS,
    RIGHTS_RESERVED,
    iter_known_texts,
)
from pawledger.operators.columns import with_column_no_pushdown
from pawledger.operators.relational import create_local_df, aggregate_by

# Spellings treated as equal when matching licenses. Variants that differ only by a space or hyphen need no entry.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "holder": "owner",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# A copyright line must have a year or the copyright symbol; a line that merely starts with "copyright" is license text.
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{]y)|(?:c\)|©)[ \t]*+(?:\d{4}|copyright))[^\n]*+"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)](?=[ \t])"
_IGNORED_LINE_STARTS = rf"\n[^\p{{L}}\p{{N}}\n©]*+(?:{_COPYRIGHT}|{_LIST_NUMBER})"
_PUNCTUATION = r"[^a-z\n\p{L}\p{N}&]++"

# Normalized text before and after each occurrence of the licensor's name in a short license.
_DISCLAIMER = "innoeventshall"
_NAME_DELIMITERS = (
    ("neitherthenameof", "northenames"),
    ("softwareisprovidedby", "asisand"),
    (_DISCLAIMER, "beliable"),
)
_NAMES_PATTERN = "|".join(
    f"(?<={prefix}).{{1,80}}?(?={suffix})" for prefix, suffix in _NAME_DELIMITERS
)


def canonical_lines(text: str) -> str:
    """Return a SQL expression that normalizes ``text``, keeping only letters, digits and line breaks."""
    lines = (
        f"concat('\\n', replace(replace(lower({text}), '\\r\\n', '\\n'), '\\r', '\\n'))"
    )
    cleaned = f"regexp_replace({lines}, {literal(_IGNORED_LINE_STARTS)}, '\\n')"
    # Once spaces are removed, "under a GPL" would otherwise match "under AGPL".
    cleaned = f"replace({cleaned}, ' under a ', ' under the ')"
    stripped = (
        f"regexp_replace(replace({cleaned}, ' ', ''), {literal(_PUNCTUATION)}, '')"
    )
    return reduce(
        lambda sql, pair: f"replace({sql}, '{pair[0]}', '{pair[1]}')",
        EQUIVALENT_SPELLINGS.items(),
        stripped,
    )


def _digest(lines: str) -> str:
    """Return a SQL expression that hashes normalized lines.

    An "all rights reserved" line between other lines is ignored, like a copyright line.
    """
    joined = f"replace(replace({lines}, '\\nallrightsreserved\\n', ''), '\\n', '')"
    return f"sha2(if(contains({joined}, '{_DISCLAIMER}'), regexp_replace({joined}, '{_NAMES_PATTERN}', ''), {joined}), 256)"


def license_digests(
    spark: SparkSession, license_texts: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a ``digest`` to ``license`` lookup from (license id, text) pairs, keeping the smallest id per digest."""
    licenses_df = create_local_df(spark, license_texts, "license string, text string")
    digests_df = licenses_df.selectExpr(
        "license", f"{_digest(canonical_lines('text'))} AS digest"
    )
    return aggregate_by(
        digests_df.filter("digest != sha2('', 256)"), ["digest"], license="min(license)"
    )


def _built_in_digests(spark: SparkSession) -> DataFrame:
    precomputed = [
        (digest, license_id)
        for license_id, digests in LONG_LICENSE_DIGESTS.items()
        for digest in digests
    ]
    return license_digests(spark, iter_known_texts()).union(
        create_local_df(spark, precomputed, "digest string, license string")
    )


def scan_licenses(
    documents: DataFrame,
    known_licenses: Iterable[tuple[str, str]] | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Match each document's full text, and each complete paragraph and line, against ``known_licenses``.

    Returns one row per id with ``doc_id``, the ``digest`` of the full text, ``is_license_text``
    (whether that digest is known), a sorted array of all matched ``licenses``, and the effective
    ``license``. A full-text match takes precedence, then the first notice; a standalone
    "all rights reserved" ranks last.

    Null text is treated as empty and has no license. Rows with the same id, including null, are
    aggregated together. Other columns are ignored, and empty input produces an empty result.
    ``known_licenses`` is an in-memory list, which bounds the size of the broadcast.
    """
    spark = documents.sparkSession
    digests_df = (
        _built_in_digests(spark)
        if known_licenses is None
        else license_digests(spark, known_licenses)
    )
    texts_df = documents.select(
        F.col(identifier(key)).alias("doc_id"), text_column(text).alias("text")
    )
    normalized_df = with_column_no_pushdown(
        texts_df, "lines", canonical_lines("coalesce(text, '')")
    )
    paragraphs_expr = "if(contains(lines, '\\n\\n'), split(lines, '\\n\\n+'), array())"
    segments_df = normalized_df.selectExpr(
        "doc_id",
        f"posexplode(concat(array(lines), {paragraphs_expr}, split(lines, '\\n'))) AS (place, unit)",
    )
    joined_df = segments_df.selectExpr(
        "doc_id", "place", f"{_digest('unit')} AS digest"
    ).join(F.broadcast(digests_df), "digest", "left")
    precedence_expr = f"struct(license = {literal(RIGHTS_RESERVED)}, place, license)"
    matches_df = aggregate_by(
        joined_df.filter("place = 0 OR license IS NOT NULL"),
        ["doc_id"],
        first=f"min({precedence_expr}) FILTER (WHERE license IS NOT NULL)",
        licenses="sort_array(collect_set(license))",
        is_license_text="bool_or(place = 0 AND license IS NOT NULL)",
        digest="min(digest) FILTER (WHERE place = 0)",
    )
    return matches_df.select(
        "doc_id", "first.license", "licenses", "is_license_text", "digest"
    )
