"""Mix sources by target weight into shuffled shards, without a global sort or Python on the executors.

Each source is a stream of documents in a deterministic random order, repeated until the source
reaches its target. The streams are split into fixed-size blocks, and ``quota_tree`` determines how
many blocks of each source go to each shard. Shards take disjoint ranges of the permuted block
indices, then each shard shuffles its own documents. Documents are never split.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.functions.quoting import identifier, literal
from pawledger.llm.expressions import permute_index, word_count
from pawledger.llm.frames import text_column, with_join_key, with_offsets
from pawledger.llm.quota_tree import split_quotas
from pawledger.operators.columns import (
    with_columns,
    make_unique_names,
    rename_conflicting_columns,
)
from pawledger.operators.relational import aggregate_by
from pawledger.storage.scratch import materialize


def weights_by_name(weights: Mapping[str, float], default: float = 0) -> str:
    """Build a ``MixConfig.weight`` expression by source name. Unlisted sources, including null, get ``default``."""
    cases = " ".join(
        f"WHEN {literal(source)} THEN {float(weight)}D"
        for source, weight in weights.items()
    )
    return f"CASE source {cases} ELSE {float(default)}D END"


def round_robin_weights(*weights: float) -> str:
    """Build a ``MixConfig.weight`` expression that cycles through ``weights`` in source order."""
    return f"array({', '.join(f'{float(weight)}D' for weight in weights)})[source_no % {len(weights)}]"


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a mix.

    ``weight`` is a SQL expression over ``source``, ``source_size`` and ``source_no`` (the source's
    zero-based index in code point order, nulls last). The word budget is ``share`` times the total
    word count and is allocated by weight. Each source is capped at ``max_epochs`` times its size, and
    the excess is redistributed to the others by weight. ``tolerance`` is the allowed relative deviation
    from a source's target. The shard count is chosen to give about ``shard_words`` words per shard,
    and is at least ``min_shards``.
    """

    weight: str
    share: float = 1.0
    max_epochs: int = 3
    tolerance: float = 0.005
    block_words: int = 2**11
    shard_words: int = 2**22
    min_shards: int = 16
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling and shard assignments for a mix, without the document text.

    ``documents`` has ``document``, ``size`` and ``source``; ``sources`` has ``source``, ``source_no``,
    ``source_size``, ``weight`` and ``target``; ``places`` has ``document``, ``epoch``, ``shard`` and
    ``position``, with one row each time a document is sampled. ``document.id`` is the input id.
    """

    documents: DataFrame
    sources: DataFrame
    places: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, sampled words (``taken``) and positions (``places``)."""
        positions_df = aggregate_by(
            self.places,
            ["document"],
            places="sort_array(collect_list(struct(shard, position)))",
        )
        usage_df = _join_sources(self.documents, self.sources).join(
            positions_df, "document", "left"
        )
        return with_columns(usage_df, places="coalesce(places, array())").selectExpr(
            "document.id AS doc_id",
            "size",
            "source_size",
            "target",
            "size * size(places) AS taken",
            "source",
            "places",
        )


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Compute how many times each document is sampled, and the shard and position of each occurrence.

    A source's sampled word count deviates from its target by at most half a document, and exceeds the
    tolerance only if no documents are short enough to close the gap. Within a source, documents'
    sample counts differ by at most one. The result depends on the seed but not on row order.

    A null source is treated like any other. Null or blank text has size 0 and is never sampled. Rows
    are deduplicated by id, source and text; null ids are allowed. Empty input produces an empty mix.
    """
    keyed_df = documents.select(
        _document_key(key, text, source).alias("document"),
        text_column(source),
        text_column(text),
    )
    sizes_df = keyed_df.toDF("document", "source", "text").selectExpr(
        "document", "source", f"{word_count('text')} AS size"
    )
    sizes_df = materialize(sizes_df.distinct())
    sources_df = materialize(compute_source_targets(sizes_df, config))
    total_words = sources_df.selectExpr("coalesce(sum(ceil(target)), 0)").first()[0]
    num_shards = max(config.min_shards, math.ceil(total_words / config.shard_words))

    sharded_df = _expand_epochs(sizes_df, sources_df, config).join(
        _assign_block_shards(sources_df, num_shards, config), ["source_no", "block"]
    )
    order_by = f"xxhash64({config.seed}L, epoch, document), document, epoch"
    position_expr = f"bigint(row_number() OVER (PARTITION BY shard ORDER BY {order_by})) - 1 AS position"
    return MixPlan(
        sizes_df,
        sources_df,
        sharded_df.selectExpr("document", "epoch", "shard", position_expr),
    )


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Apply ``plan_mix``, returning each row once per time it is sampled, with ``epoch``, ``shard`` and ``position``.

    Existing columns with these names get a numeric suffix. Among rows with the same id, source and
    text, an arbitrary one is used.
    """
    positions_df = materialize(
        plan_mix(documents, config, key=key, text=text, source=source).places
    )
    [join_key] = make_unique_names(["document"], documents.columns)
    keyed_df = rename_conflicting_columns(
        with_join_key(documents, join_key, _document_key(key, text, source)),
        positions_df.columns[1:],
    )
    return (
        keyed_df.dropDuplicates([join_key])
        .join(positions_df.withColumnRenamed("document", join_key), join_key)
        .drop(join_key)
    )


def compute_source_targets(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``target`` word count.

    Uses water-filling: redistributing the excess until no source exceeds its cap converges to a single
    ratio of words to weight. With sources ordered by how soon they reach their cap, each prefix gives
    a candidate ratio by capping those sources and dividing the remaining budget among the rest. The
    final ratio is the maximum. The unpartitioned windows process only one row per source.
    """
    sources_df = aggregate_by(sizes_df, ["source"], source_size="sum(size)")
    sources_df = with_columns(
        sources_df, source_no="row_number() OVER (ORDER BY source NULLS LAST) - 1"
    )
    sources_df = with_columns(
        sources_df, weight=f"greatest(double({config.weight}), 0D)"
    )
    sources_df = with_columns(
        sources_df, most=f"if(weight > 0, {config.max_epochs} * source_size, 0)"
    )
    window_prefix = "ORDER BY try_divide(most, weight), source_no ROWS BETWEEN"
    sources_df = with_columns(
        sources_df,
        words=f"{float(config.share)}D * sum(source_size) OVER ()",
        filled=f"sum(most) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) - most",
        open_weight=f"sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)",
    )
    target_expr = "least(double(most), weight * max(try_divide(words - filled, open_weight)) OVER ()) AS target"
    return sources_df.selectExpr(
        "source", "source_no", "source_size", "weight", target_expr
    )


def _document_key(key: str, text: str, source: str) -> Column:
    content_hash = F.xxhash64(text_column(source), F.lit(0), text_column(text))
    return F.struct(F.col(identifier(key)).alias("id"), content_hash.alias("content"))


def _join_sources(sizes_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    return sizes_df.join(
        sources_df.withColumnRenamed("source", "name"), F.expr("source <=> name")
    ).drop("name")


def _expand_epochs(
    sizes_df: DataFrame, sources_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per document and epoch, with the block of the source stream where the document starts.

    After the full epochs (``whole_passes``), a partial epoch samples the documents whose midpoint
    falls within the remainder of the target (``rest``).
    """
    streams_df = with_offsets(
        _join_sources(sizes_df.filter("size > 0"), sources_df),
        "source_no",
        "document",
        "size",
        config.seed,
    )
    streams_df = with_columns(
        streams_df.drop("source", "weight", "group_total"),
        whole_passes="int(target / source_size)",
    )
    streams_df = with_columns(streams_df, rest="target - whole_passes * source_size")
    streams_df = materialize(
        with_columns(
            streams_df, last_offset="if(offset + size / 2 <= rest, offset, NULL)"
        )
    )
    epochs_df = with_columns(
        _rebalance_last_epoch(streams_df, config),
        epoch="explode(sequence(0, whole_passes))",
    )
    offsets_df = with_columns(
        epochs_df,
        start="epoch * source_size + if(epoch < whole_passes, offset, last_offset)",
    )
    block_expr = f"start DIV {config.block_words} AS block"
    return offsets_df.filter("start IS NOT NULL").selectExpr(
        "document", "epoch", "source_no", block_expr
    )


def _rebalance_last_epoch(streams_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add or remove short documents in the last epoch of sources that a long document pushed outside tolerance.

    Each iteration halves a source's deviation or exhausts the documents short enough to reduce it,
    so the loop converges quickly.
    """
    for seed in count(config.seed + 1):
        totals_df = aggregate_by(
            streams_df,
            ["source_no", "target", "rest"],
            filled="sum(nvl2(last_offset, size, 0))",
        )
        deviations_df = with_columns(totals_df, miss="rest - filled").filter(
            f"abs(miss) > {float(config.tolerance)}D * target"
        )
        off_target_df = streams_df.join(
            materialize(deviations_df.select("source_no", "filled", "miss")),
            "source_no",
        )
        candidates_df = off_target_df.filter(
            "size <= abs(miss) AND (last_offset IS NULL) = (miss > 0)"
        )
        candidates_df = materialize(
            candidates_df.select("document", "source_no", "size", "filled", "miss")
        )
        if candidates_df.isEmpty():
            return streams_df
        selected_df = with_offsets(
            candidates_df, "source_no", "document", "size", seed
        ).filter("offset + size / 2 <= abs(miss)")
        updates_df = materialize(
            selected_df.selectExpr(
                "document", "miss > 0 AS enters", "filled + offset AS new_offset"
            )
        )
        last_offset_expr = (
            "CASE WHEN enters THEN new_offset WHEN enters IS NULL THEN last_offset END"
        )
        streams_df = with_columns(
            streams_df.join(updates_df, "document", "left"),
            last_offset=last_offset_expr,
        ).select(streams_df.columns)


def _assign_block_shards(
    sources_df: DataFrame, num_shards: int, config: MixConfig
) -> DataFrame:
    """Assign a ``shard`` to each ``block`` of each source stream."""
    quotas_df = sources_df.selectExpr(
        "source_no", f"ceil(target / {config.block_words}) AS blocks"
    )
    ranges_df = split_quotas(quotas_df, num_shards, config.seed).join(
        quotas_df.toDF("source_no", "quota"), "source_no"
    )
    indices_df = with_columns(
        ranges_df, draw="explode(sequence(first, first + blocks - 1))"
    )
    block_expr = permute_index("draw", "quota", f"{config.seed}L, source_no")
    return indices_df.selectExpr("source_no", f"{block_expr} AS block", "shard")
