"""The standard reports as Spark SQL, one file per report, for analysts to copy and edit."""

from collections.abc import Iterable
from importlib.resources import files

# Same as the exported reports, but with the rolling total and the length-of-stay range added.
ANALYST_REPORTS = (
    "monthly_intake_rolling",
    "outcome_distribution",
    "los_by_intake_type_range",
    "top_breeds_by_volume",
    "dog_breed_adoption_rate",
    "seasonal_intake",
    "live_outcome_rate_by_year",
    "named_vs_unnamed",
)


def load_statements(names: Iterable[str] = ANALYST_REPORTS) -> dict[str, str]:
    """Return the SQL text of the given reports, keyed by report name."""
    return {
        name: (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
        for name in names
    }
