"""Match phone reports of stray animals to shelter intakes."""

from pyspark.sql import DataFrame

from pawledger.functions.text import label
from pawledger.operators.columns import with_columns, nullify_missing_markers
from pawledger.operators.relational import union_by_name
from pawledger.operators.sequences import KeyedSequences
from pawledger.plans.locations import with_standard_place
from pawledger.storage.scratch import materialize


def match_calls_to_intakes(calls: DataFrame, intakes: DataFrame) -> DataFrame:
    """Return every call with its standardized ``place`` and the next cleaned intake for that place and species, if any.

    Several calls may report the same animal, so they may match the same intake. There is no time
    limit; use ``hours_to_intake`` and ``place_kind`` to assess match quality. A call without a
    place or species is left unmatched. Calls and intakes are scanned as one sequence per place and
    species, which avoids a many-to-many join on a hot key such as the most common town.
    """
    species_expr = f"{label('animal_type')} AS animal_type"
    call_events_df = nullify_missing_markers(calls).selectExpr(
        "call_id AS id",
        "called_at AS time",
        "false AS is_intake",
        species_expr,
        "found_location",
    )
    intake_events_df = intakes.selectExpr(
        "source_seq AS id",
        "intake_datetime AS time",
        "true AS is_intake",
        "animal_type",
        "found_location",
    )
    with_place_df = with_standard_place(
        union_by_name([call_events_df, intake_events_df])
    ).drop("found_location", "town")
    events = materialize(
        with_columns(with_place_df, species="coalesce(animal_type, '')")
    )
    scanned_df = KeyedSequences(
        events, ["place", "species"], ["time", "is_intake", "id"]
    ).scan(
        after={
            "intake": "IF(is_intake AND place != '' AND species != '', struct(id, time), NULL)"
        }
    )
    return scanned_df.filter("NOT is_intake").selectExpr(
        "id AS call_id",
        "time AS called_at",
        "animal_type",
        "nullif(place, '') AS place",
        "IF(place = '', NULL, place_kind) AS place_kind",
        "intake.id AS intake_seq",
        "intake.time AS intake_datetime",
        "(intake.time - time) DIV INTERVAL 1 HOUR AS hours_to_intake",
    )
