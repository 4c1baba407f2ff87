"""Standardization of free-text found locations.

A location consists of a site (an address, street or intersection), a town, or both separated by
``in`` or a comma. A region in parentheses and a note may follow. Each spelling is normalized to a
canonical form, and spellings with the same form are treated as one place. There is no pairwise
comparison, so cost scales with the number of spellings and a common town costs no more than a rare one.
"""

from pyspark.sql import DataFrame

from pawledger.functions.quoting import literal, is_in
from pawledger.functions.text import normalize_whitespace, strip_column, regex_replace
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import aggregate_by, with_group_aggregates
from pawledger.storage.scratch import materialize

# Abbreviations of street types and compass points, mapped to their full forms.
STREET_TYPES = {
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "cir": "circle",
    "ct": "court",
    "cv": "cove",
    "dr": "drive",
    "hwy": "highway",
    "ln": "lane",
    "pkwy": "parkway",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "ter": "terrace",
    "trl": "trail",
    "wy": "way",
}
COMPASS_POINTS = {"n": "north", "e": "east", "s": "south", "w": "west"}

_NOTE_PATTERN = r"(?sU)(?:[(\r\n;\\]|\s\p{Pd}\s|\bnote:).*"
_REGION_PATTERN = r"^\(([a-z]{2})\)"
_FIRST_TWO_PARTS_PATTERN = r"^([^,]*?)( in |,|$)([^,]*)"
_INTERSECTION_PATTERN = r" ?(?:&|@|(?<!\d)/|/(?!\d)) ?| (?:and|at) "
_HOUSE_NUMBER_PATTERN = r"^[0-9]+[a-z]? "


def standardize_locations(intakes: DataFrame) -> DataFrame:
    """Map each found location in the cleaned intakes to its canonical ``place``, with per-place totals.

    ``place_kind`` is ``address``, ``crossing``, ``street`` or ``town``. Locations that are blank
    or contain only a note have no place and are dropped.
    """
    location_counts = aggregate_by(intakes, ["found_location"], intake_count="count(*)")
    places = with_group_aggregates(
        with_standard_place(location_counts),
        "place",
        place_spellings="count(*)",
        place_intakes="sum(intake_count)",
    )
    return places.filter("place != ''")


def with_standard_place(locations: DataFrame) -> DataFrame:
    """Return ``found_location`` with its ``place``, ``place_kind`` and ``town``, then the other columns.

    A missing region is imputed when all spellings that specify a region for that town agree.
    """
    parsed_df = materialize(_parse_locations(locations))
    town_regions = aggregate_by(
        parsed_df.filter("region != '' AND town != ''"),
        ["town"],
        only="min(region)",
        last="max(region)",
    )
    joined_df = parsed_df.join(
        materialize(town_regions.filter("only = last")), "town", "left"
    )
    town_expr = "nullif(town, '') || coalesce(' (' || coalesce(nullif(region, ''), only) || ')', '')"
    other_columns = [name for name in locations.columns if name != "found_location"]
    return joined_df.selectExpr(
        "found_location",
        f"concat_ws(' in ', site, {town_expr}) AS place",
        "place_kind",
        "town",
        *other_columns,
    )


def _parse_locations(locations: DataFrame) -> DataFrame:
    df = with_columns(locations, text=f"lower({strip_column('found_location')})")
    df = with_columns(
        df,
        region=f"regexp_extract(regexp_extract(text, {literal(_NOTE_PATTERN)}, 0), {literal(_REGION_PATTERN)})",
        text=normalize_whitespace(
            f"replace({regex_replace('text', _NOTE_PATTERN, '')}, '.')"
        ),
    )
    first_part, separator, second_part = (
        f"trim(regexp_extract(text, {literal(_FIRST_TWO_PARTS_PATTERN)}, {group}))"
        for group in (1, 2, 3)
    )
    df = with_columns(
        df,
        first=regex_replace(first_part, _INTERSECTION_PATTERN, "&"),
        joint=separator,
        second=second_part,
    )

    # Text after a comma is the town if the first part is a site, and a note if the first part is a town.
    has_street_suffix = is_in(
        "substring_index(first, ' ', -1)", [*STREET_TYPES, *STREET_TYPES.values()]
    )
    is_site = f"joint = 'in' OR contains(first, '&') OR first RLIKE {literal(_HOUSE_NUMBER_PATTERN)} OR {has_street_suffix}"
    df = with_columns(
        df, site=f"IF({is_site}, first, '')", town=f"IF({is_site}, second, first)"
    )

    abbreviation_entries = ", ".join(
        f"'{abbreviation}', '{full_form}'"
        for abbreviation, full_form in (STREET_TYPES | COMPASS_POINTS).items()
    )
    expanded_words_expr = f"transform(split(street, ' '), word -> coalesce(try_element_at(map({abbreviation_entries}), word), word))"
    streets_expr = f"sort_array(transform(array_remove(split(site, '&'), ''), street -> array_join({expanded_words_expr}, ' ')))"
    place_kind_expr = f"""CASE
        WHEN size(streets) = 0 THEN 'town'
        WHEN size(streets) > 1 THEN 'crossing'
        WHEN site RLIKE {literal(_HOUSE_NUMBER_PATTERN)} THEN 'address'
        ELSE 'street'
    END"""
    return with_columns(df, streets=streets_expr).selectExpr(
        *locations.columns,
        "nullif(array_join(streets, ' & '), '') AS site",
        f"{place_kind_expr} AS place_kind",
        "town",
        "region",
    )
