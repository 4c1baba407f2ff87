"""Expressions that parse an animal's sex, age, breed and outcome from free-text fields."""

from pawledger.functions.quoting import literal, is_in
from pawledger.functions.text import matches, strip_column

UNKNOWN = "Unknown"

# Days per age unit; plural forms are also accepted.
DAYS_PER_UNIT = {"year": 365, "month": 30, "week": 7, "day": 1}

# Age groups mapped to their exclusive upper bound in days.
AGE_GROUPS = {
    "< 3 months": 90,
    "3-12 months": 365,
    "1-3 years": 1095,
    "3-7 years": 2555,
}
OLDEST_AGE_GROUP = "7+ years"

# Substrings of the outcome text mapped to categories. Order matters: the first match takes precedence.
OUTCOME_KEYWORDS = {
    "adopt": "Adoption",
    "transfer": "Transfer",
    "return": "Return to Owner",
    "euthan": "Euthanasia",
    "died": "Died",
    "rto": "Return to Owner",
}
OTHER_OUTCOME = "Other"
OUTCOME_CATEGORIES = (*dict.fromkeys(OUTCOME_KEYWORDS.values()), OTHER_OUTCOME)
CATEGORY_COLUMNS = {
    category: category.lower().replace(" ", "_") for category in OUTCOME_CATEGORIES
}
LIVE_OUTCOMES = ("Adoption", "Transfer", "Return to Owner")

_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"


def _space_count(text: str) -> str:
    return f"octet_length({text}) - octet_length(replace({text}, ' '))"


def neuter_status(text: str) -> str:
    """The first of exactly two words, as in ``Spayed Female``. Takes squeezed text."""
    return f"IF({_space_count(text)} = 1, substring_index({text}, ' ', 1), '{UNKNOWN}')"


def parse_sex(text: str) -> str:
    """Extract the last word of a one- or two-word value. Expects normalized whitespace."""
    is_parsable = f"{text} != '' AND {_space_count(text)} <= 1"
    return f"IF({is_parsable}, substring_index({text}, ' ', -1), '{UNKNOWN}')"


def age_days(text: str) -> str:
    """Convert an age like ``1.5 weeks old`` to days, or null if invalid. Expects normalized whitespace."""
    number = f"substring_index({text}, ' ', 1)"
    return f"IF({matches(number, _DECIMAL)}, double({number}) * {age_unit_days(text)}, NULL)"


def age_unit_days(text: str) -> str:
    """Return the number of days in an age's unit. Expects normalized whitespace."""
    unit = f"lower(substring_index(substring_index({text}, ' ', 2), ' ', -1))"
    map_entries = ", ".join(
        f"'{name}', {days}, '{name}s', {days}" for name, days in DAYS_PER_UNIT.items()
    )
    return f"try_element_at(map({map_entries}), {unit})"


def age_years(days: str) -> str:
    """Convert days to years, rounded half-even to one decimal. Adding zero normalizes -0.0 to 0.0."""
    return f"rint({days} / {DAYS_PER_UNIT['year']} * 10) / 10 + 0D"


def age_group(days: str) -> str:
    """Bucket an age in days into an age group."""
    when_clauses = " ".join(
        f"WHEN {days} < {upper_bound} THEN '{name}'"
        for name, upper_bound in AGE_GROUPS.items()
    )
    return f"CASE WHEN {days} IS NULL THEN '{UNKNOWN}' {when_clauses} ELSE '{OLDEST_AGE_GROUP}' END"


def first_breed(breed: str) -> str:
    """Extract the breed before the first slash and remove `` Mix``. Pass the result to ``primary_breed``."""
    return f"replace(substring_index({breed}, '/', 1), ' Mix')"


def primary_breed(column: str) -> str:
    """Strip a column holding the output of ``first_breed``, defaulting to ``Unknown`` if null or empty."""
    stripped = strip_column(column)
    return f"IF({stripped} != '', {stripped}, '{UNKNOWN}')"


def is_mix(breed: str) -> str:
    """Check whether a breed is a mix or crossbreed; false for null."""
    return f"coalesce(contains({breed}, 'Mix') OR contains({breed}, '/'), false)"


def outcome_category(outcome_text: str) -> str:
    """Map outcome text to one of ``OUTCOME_CATEGORIES``. Expects lowercase input."""
    when_clauses = " ".join(
        f"WHEN contains({outcome_text}, {literal(keyword)}) THEN {literal(category)}"
        for keyword, category in OUTCOME_KEYWORDS.items()
    )
    return f"CASE {when_clauses} ELSE '{OTHER_OUTCOME}' END"


def is_live_outcome(category: str) -> str:
    """Check whether an outcome category means the animal left the shelter alive."""
    return is_in(category, LIVE_OUTCOMES)
