"""Date and time expressions. All timestamps are ``TIMESTAMP_NTZ`` values interpreted as UTC."""

from pawledger.functions.quoting import string_array
from pawledger.functions.text import matches, strip_column, regex_replace

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Meteorological seasons: three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")

# Input years outside this range are treated as data entry errors.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_PATTERN = rf"\d\d\d\d-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{{1,9}})?)?(?:{_OFFSET_PATTERN})?)?"
_US_PATTERN = (
    r"\d\d?/\d\d?/\d{4}(?: \d\d?:\d\d(?::\d\d)?| (?:0?[1-9]|1[0-2]):\d\d:\d\d [AP]M)?"
)


def normalize_time_text(column: str) -> str:
    """Strip and uppercase a timestamp string, as ``parse_time`` expects."""
    return f"upper({strip_column(column)})"


def parse_time(text: str) -> str:
    """Parse an ISO 8601 or US ``M/d/yyyy`` string as a UTC timestamp; null for any other input.

    ``text`` is referenced many times, so pass a column precomputed with ``normalize_time_text``.
    The regexes validate the format, and Spark's cast validates the date and time values.
    """
    us_year = f"substring_index({text}, '/', -1)"
    return f"""CASE
        WHEN {_starts_with_valid_year(text)} AND {matches(text, _ISO_PATTERN)} THEN {_parse_iso_time(text)}
        WHEN {_starts_with_valid_year(us_year)} AND {matches(text, _US_PATTERN)} THEN {_parse_us_time(text)}
    END"""


def _starts_with_valid_year(text: str) -> str:
    return f"{text} >= '{FIRST_YEAR}' AND {text} < '{LAST_YEAR + 1}'"


def _parse_iso_time(text: str) -> str:
    sign = f"substr({text}, -6, 1)"
    offset = f"make_dt_interval(0, int(substr({text}, -6, 3)), int({sign} || substr({text}, -2)))"
    return f"""IF(
        {sign} IN ('+', '-') AND octet_length({text}) > 10,
        try_cast(substr({text}, 1, octet_length({text}) - 6) AS timestamp_ntz) - {offset},
        try_cast(replace({text}, 'Z') AS timestamp_ntz))"""


def _parse_us_time(text: str) -> str:
    year_first = regex_replace(text, r"(\d+)/(\d+)/(\d+)( [\d:]+)?.*", "$3-$1-$2$4")
    pm_offset = f"IF(endswith({text}, 'PM'), 12, 0)"
    hour_12_correction = (
        f"IF(endswith({text}, 'M') AND contains({text}, ' 12:'), 12, 0)"
    )
    hour_shift = f"make_dt_interval(0, {pm_offset} - {hour_12_correction})"
    return f"try_cast({year_first} AS timestamp_ntz) + {hour_shift}"


def day_name(weekday: str) -> str:
    """Map a weekday index (Monday = 0) to its English name."""
    return f"get({string_array(DAY_NAMES)}, {weekday})"


def season(month: str) -> str:
    """Map a month number to its season."""
    return f"get({string_array(SEASONS)}, int({month} % 12 DIV 3))"


def calendar_parts(timestamp: str, prefix: str) -> dict[str, str]:
    """Return expressions for a timestamp's date, year, month, day name and season, keyed by column name."""
    return {
        f"{prefix}_date": f"date({timestamp})",
        f"{prefix}_year": f"year({timestamp})",
        f"{prefix}_month": f"month({timestamp})",
        f"{prefix}_dow": day_name(f"weekday({timestamp})"),
        f"{prefix}_season": season(f"month({timestamp})"),
    }


def month_start(year: str, month: str) -> str:
    """Return the first day of the given month."""
    return f"make_date({year}, {month}, 1)"


def elapsed_days(start: str, end: str) -> str:
    """Count elapsed 24-hour periods, rounding down: 23:00 to 01:00 is 0, and minus one hour is -1."""
    truncated_days = f"extract(DAY FROM {end} - {start})"
    return (
        f"{truncated_days} - int({start} + make_dt_interval({truncated_days}) > {end})"
    )
