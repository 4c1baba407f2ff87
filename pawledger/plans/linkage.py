"""Entity resolution for animal IDs and breed spellings.

Both jobs avoid pairwise comparison. Each generates match keys such that two items are linked if and
only if they share a key, then resolves transitive links with ``components_by_shared_key``.
"""

from pyspark.sql import DataFrame

from pawledger.functions.text import strip
from pawledger.operators.columns import with_columns, with_parsed_timestamp
from pawledger.operators.components import components_by_shared_key
from pawledger.operators.relational import aggregate_by, with_group_aggregates
from pawledger.plans.reports import IS_KNOWN_BREED
from pawledger.storage.scratch import materialize

MATCH_COLUMNS = (
    "called",
    "born",
    "animal_type",
    "primary_breed",
    "sex_outcome",
    "color",
)


def normalize_name(name_col: str) -> str:
    """Build SQL that lowercases and trims a name and removes the asterisk marking staff-assigned names."""
    without_asterisks = f"replace({name_col}, '*')"
    return f"lower({strip(without_asterisks)})"


def link_reregistered_animals(outcomes: DataFrame) -> DataFrame:
    """Cluster animal IDs that match on ``MATCH_COLUMNS``, adding each cluster's smallest ID and size.

    A record is used for matching only if all of its ``MATCH_COLUMNS`` are non-empty.
    """
    parsed_df = with_parsed_timestamp(
        outcomes.filter("animal_id IS NOT NULL"), "date_of_birth", "born"
    )
    normalized_df = with_columns(
        parsed_df, called=normalize_name("name"), born="string(unix_date(date(born)))"
    )
    has_all_match_columns = " AND ".join(f"{column} != ''" for column in MATCH_COLUMNS)
    match_keys = materialize(
        normalized_df.selectExpr(
            "animal_id AS node",
            f"IF({has_all_match_columns}, struct({', '.join(MATCH_COLUMNS)}), NULL) AS key",
        )
    )
    components = components_by_shared_key(match_keys.filter("key IS NOT NULL"))
    clusters = with_group_aggregates(
        components, "component", master_id="min(node)", group_size="count(*)"
    )
    all_ids = match_keys.select("node").distinct()
    return all_ids.join(clusters, "node", "left").selectExpr(
        "node AS animal_id",
        "coalesce(master_id, node) AS master_id",
        "coalesce(group_size, 1) AS group_size",
    )


def cluster_breed_spellings(intakes: DataFrame) -> DataFrame:
    """Map each breed spelling to the most frequent spelling in its cluster.

    Clusters are the connected components of spellings within edit distance 1, ignoring case.
    """
    breed_counts = materialize(
        aggregate_by(intakes, ["primary_breed"], intake_count="count(*)")
    )
    spellings = with_columns(
        breed_counts.filter(IS_KNOWN_BREED), node="lower(primary_breed)"
    )
    components = components_by_shared_key(
        materialize(_build_single_edit_keys(spellings.select("node").distinct()))
    )
    clusters = with_group_aggregates(
        with_columns(
            spellings.join(components, "node", "left"),
            component="coalesce(component, node)",
        ),
        "component",
        canonical_breed="min(struct(-intake_count, primary_breed)).primary_breed",
        group_spellings="count(*)",
        group_intakes="sum(intake_count)",
    )
    return clusters.drop("node", "component")


def _build_single_edit_keys(words: DataFrame) -> DataFrame:
    """Generate a match key for each pattern made by substituting or inserting one wildcard in a word.

    Two distinct words share a pattern if and only if their edit distance is 1. Patterns are hashed
    so that shuffle size does not grow quadratically with word length.
    """
    wildcard_positions = words.selectExpr(
        "node", "explode(sequence(0, 2 * length(node))) AS slot"
    )
    prefix = "left(node, int(slot DIV 2))"
    suffix = "substr(node, int((slot + 3) DIV 2))"
    return wildcard_positions.selectExpr(
        "node", f"unhex(md5(concat(slot DIV 2, ':', {prefix}, {suffix}))) AS key"
    )
