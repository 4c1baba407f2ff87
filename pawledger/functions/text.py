"""Expressions that normalize missing values, whitespace and letter case.

Most values are already clean, so each expression runs a cheap fast-path check before rewriting.
"""

from pawledger.functions.quoting import string_array, literal, is_in

# Null markers written by spreadsheets and export tools. Matching is exact, including case and whitespace.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_NORMALIZED_WORDS_PATTERN = r"[!-~]++(?: [!-~]++)*+"
_TITLE_CASE_PATTERN = r"\*?+[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def regex_replace(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of a regular expression."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def is_missing_marker(text: str) -> str:
    """Check whether ``text`` is a missing-value marker; null for null input."""
    return is_in(text, MISSING_MARKERS)


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"IF({is_missing_marker(text)}, NULL, {text})"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace, which ``trim`` does not handle."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def strip_column(column: str) -> str:
    """Apply ``strip`` to a column reference; several times faster when few values are padded."""
    starts_clean = f"{column} >= '!' AND {column} < '~'"
    ends_clean = f"NOT {is_in(f'substr({column}, -1)', WHITE_SPACE)}"
    return f"IF({starts_clean} AND {ends_clean}, {column}, {strip(column)})"


def normalize_whitespace(text: str) -> str:
    """Strip the text and collapse internal whitespace to single spaces."""
    single_spaced = regex_replace(text, r"(?U)\s+", " ")
    return (
        f"IF({matches(text, _NORMALIZED_WORDS_PATTERN)}, {text}, trim({single_spaced}))"
    )


def title_case(text: str) -> str:
    """Strip the text and capitalize each run of cased letters: ``o'MALLEY`` becomes ``O'Malley``."""
    return (
        f"IF({matches(text, _TITLE_CASE_PATTERN)}, {text}, {_apply_title_case(text)})"
    )


def label(text: str) -> str:
    """Apply ``title_case`` to a non-missing value, returning null if the result is a missing-value marker."""
    title_or_null = f"get(array_except(array({_apply_title_case(text)}), {string_array(MISSING_MARKERS)}), 0)"
    return f"IF({matches(text, _TITLE_CASE_PATTERN)} IS NOT FALSE, {text}, {title_or_null})"


def _apply_title_case(text: str) -> str:
    # initcap only starts a word after a space, so temporarily prefix each run of letters with one. U+0149
    # is the only letter whose title case (U+02BC followed by N) does not begin with a cased letter.
    spaced = regex_replace(strip(text), f"{_CASED}+", " $0")
    return regex_replace(f"initcap({spaced})", f" (?={_CASED}|\u02bcN)", "")


def place(location: str) -> str:
    """Normalize the case and whitespace of a found location."""
    return f"lower({normalize_whitespace(location)})"
