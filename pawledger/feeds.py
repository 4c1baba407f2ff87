"""Definitions of a shelter's intake and outcome feeds, with their table and column names."""

from dataclasses import dataclass

# Placeholder id that staff enter for unregistered animals.
PLACEHOLDER_ID = "A0000000000"


@dataclass(frozen=True)
class Feed:
    """A feed definition: its string columns, the columns required for cleaning, and its free-text label columns."""

    name: str
    event: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    labels: tuple[str, ...]

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def clean_table(self) -> str:
        return f"{self.name}_clean"

    @property
    def changes_table(self) -> str:
        return f"{self.event}_changes"

    @property
    def time_column(self) -> str:
        return f"{self.event}_datetime"


INTAKES = Feed(
    name="intakes",
    event="intake",
    columns=(
        "animal_id",
        "name",
        "datetime",
        "monthyear",
        "found_location",
        "intake_type",
        "intake_condition",
        "animal_type",
        "sex_upon_intake",
        "age_upon_intake",
        "breed",
        "color",
    ),
    required=(
        "animal_id",
        "name",
        "datetime",
        "sex_upon_intake",
        "age_upon_intake",
        "breed",
    ),
    labels=("intake_type", "intake_condition", "animal_type"),
)

OUTCOMES = Feed(
    name="outcomes",
    event="outcome",
    columns=(
        "animal_id",
        "name",
        "datetime",
        "monthyear",
        "date_of_birth",
        "outcome_type",
        "outcome_subtype",
        "animal_type",
        "sex_upon_outcome",
        "age_upon_outcome",
        "breed",
        "color",
    ),
    required=("animal_id", "datetime", "outcome_type", "sex_upon_outcome", "breed"),
    labels=("outcome_type", "outcome_subtype", "animal_type"),
)

FEEDS = (INTAKES, OUTCOMES)

# Union of both feeds' string columns, for tables that hold records from either feed.
RECORD_COLUMNS = tuple(dict.fromkeys(INTAKES.columns + OUTCOMES.columns))
