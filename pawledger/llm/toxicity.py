"""Score toxicity with a weighted lexicon, and learn the lexicon from labelled documents."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.quoting import identifier
from pawledger.llm.frames import text_column, with_computed_columns
from pawledger.llm.lexicon import Lexicon, LexiconMatcher, fold
from pawledger.llm.shingles import shingle_sets
from pawledger.operators.columns import with_columns
from pawledger.operators.relational import aggregate_by
from pawledger.storage.scratch import materialize

MAX_EXAMPLES = 30_000
STEM_LENGTHS = (4, 5, 6, 7)
MIN_PRECISION = 0.7
MIN_EXCEPTION_USES = 3
DEDUP_SHINGLE_WORDS = 3


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``hits``, the number of lexicon matches in the full text.

    The score increases with the total match weight per word and depends only on the text. Null or
    empty texts score 0. All rows are kept, including duplicates, conflicting input columns get a
    numeric suffix, and empty input gives an empty result.
    """
    matcher = LexiconMatcher(lexicon)

    def score_batch(batch: pa.Array) -> list:
        densities, hits = zip(
            *(matcher.density(fold(raw_text)) for raw_text in batch.to_pylist())
        )
        return [
            [density / (density + lexicon.threshold) for density in densities],
            hits,
        ]

    return with_computed_columns(
        documents, text, score_batch, "score double, hits long"
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Learn terms, weights, exception phrases and the threshold from at most ``max_examples`` labelled rows.

    Examples are sampled by a hash of their id; the limit also bounds the data that is broadcast and
    collected to the driver. Labels with a null id or value are ignored, and an id with several labels
    is toxic if any of them is. The lexicon is empty unless both classes are present.
    """
    examples = _sample_examples(documents, labels, key, text, label, max_examples)
    lexicon = Lexicon(_fit_term_weights(examples))
    if lexicon.weights:
        lexicon = replace(
            lexicon, exceptions=_find_exceptions(examples, LexiconMatcher(lexicon))
        )
        lexicon = replace(
            lexicon, threshold=_fit_threshold(examples, LexiconMatcher(lexicon))
        )
    return lexicon


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_examples: int,
) -> DataFrame:
    """Sample one ``folded`` text per near-duplicate ``family`` and label, so duplicates don't make rare words look toxic."""

    def normalize_and_fingerprint(batch: pa.Array) -> list:
        normalized_texts = [fold(raw_text) for raw_text in batch.to_pylist()]
        sets = shingle_sets(pa.array(normalized_texts), DEDUP_SHINGLE_WORDS)
        return [normalized_texts, [shingles[:2].tobytes() for shingles in sets]]

    labels_df = labels.select(
        F.col(identifier(key)).alias("id"),
        F.col(identifier(label)).cast("boolean").alias("toxic"),
    )
    sample_df = (
        aggregate_by(labels_df.dropna(), ["id"], toxic="max(toxic)")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts_df = (
        documents.select(identifier(key), text_column(text))
        .toDF("id", "text")
        .join(F.broadcast(sample_df), "id")
    )
    normalized_df = with_computed_columns(
        texts_df, "text", normalize_and_fingerprint, "folded string, family binary"
    )
    return materialize(
        aggregate_by(normalized_df, ["family", "toxic"], folded="min(folded)")
    )


def _fit_term_weights(examples: DataFrame) -> dict[str, float]:
    """Return weights for the words, and stems shared by several words, that are over-represented in toxic examples.

    Uses a likelihood-ratio test against the toxic rate across all word occurrences, with a cutoff that rises
    with the number of words tested to correct for multiple comparisons. A term's weight is its smoothed toxic rate.
    """
    occurrences_df = examples.selectExpr(
        "family", "toxic", "explode(array_distinct(split(trim(folded), ' '))) AS word"
    )
    occurrences_df = with_columns(
        occurrences_df.filter("word != ''"), witness="if(toxic, xxhash64(family), NULL)"
    )
    aggregations = {
        "toxic": "count_if(toxic)",
        "uses": "count(*)",
        "first": "min(witness)",
        "last": "max(witness)",
    }
    word_stats_df = materialize(aggregate_by(occurrences_df, ["word"], **aggregations))
    base_rate, num_tests = word_stats_df.selectExpr(
        "sum(toxic) / sum(uses)", "count_if(uses > 1)"
    ).first()
    if not (base_rate and base_rate < 1 and num_tests):
        return {}

    stem_exprs = ", ".join(
        f"if(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in STEM_LENGTHS
    )
    term_stats_df = aggregate_by(
        with_columns(
            word_stats_df, term=f"explode(array_compact(array(word, {stem_exprs})))"
        ),
        ["term"],
        toxic="sum(toxic)",
        clean="sum(uses - toxic)",
        forms="count_if(toxic > 0)",
        has_two_witnesses="min(first) < max(last)",
    )
    log_likelihood_ratio = (
        f"toxic * ln(toxic / (toxic + clean) / {base_rate})"
        f" + if(clean > 0, clean * ln(clean / (toxic + clean) / {1 - base_rate}), 0)"
    )
    significant_df = term_stats_df.filter(
        f"""has_two_witnesses AND (forms > 1 OR NOT endswith(term, '*'))
        AND toxic / (toxic + clean) >= {max(MIN_PRECISION, base_rate)} AND {log_likelihood_ratio} >= {math.log(num_tests)}"""
    )
    return dict(
        sorted(
            significant_df.selectExpr("term", "toxic / (toxic + clean + 2)").collect()
        )
    )


def _find_exceptions(examples: DataFrame, matcher: LexiconMatcher) -> tuple[str, ...]:
    """Return bigrams containing a lexicon match that occur in several clean examples and no toxic ones."""

    def extract_bigrams(normalized_text: str) -> list[str]:
        bigrams = set()
        for hit_start in matcher.hits(normalized_text):
            hit_end = normalized_text.index(" ", hit_start + 1)
            prev_start, next_end = normalized_text.rfind(
                " ", 0, hit_start
            ), normalized_text.find(" ", hit_end + 1)
            bigrams.update(
                normalized_text[start + 1 : end]
                for start, end in ((prev_start, hit_end), (hit_start, next_end))
                if -1 < start < end
            )
        return list(bigrams)

    def extract_batch_bigrams(batch: pa.Array) -> list:
        return [list(map(extract_bigrams, batch.to_pylist()))]

    occurrences_df = with_columns(
        with_computed_columns(
            examples, "folded", extract_batch_bigrams, "phrases array<string>"
        ),
        phrase="explode(phrases)",
    )
    phrases_df = aggregate_by(
        occurrences_df,
        ["phrase"],
        harmless=f"count(*) >= {MIN_EXCEPTION_USES} AND NOT bool_or(toxic)",
    )
    return tuple(sorted(row.phrase for row in phrases_df.filter("harmless").collect()))


def _fit_threshold(examples: DataFrame, matcher: LexiconMatcher) -> float:
    """Return the density threshold that misclassifies the fewest examples, placed between adjacent observed values."""

    def compute_densities(batch: pa.Array) -> list:
        return [
            [
                matcher.density(normalized_text)[0]
                for normalized_text in batch.to_pylist()
            ]
        ]

    matched_df = with_computed_columns(
        examples, "folded", compute_densities, "density double"
    ).filter("density > 0")
    densities, gains = np.array(
        sorted(
            aggregate_by(
                matched_df, ["density"], gain="sum(if(toxic, 1, -1))"
            ).collect()
        )
    ).T
    cutoff_idx = int(np.cumsum(gains[::-1])[::-1].argmax())
    # Unseen texts match fewer terms than the training examples, so leave a wide margin below the lowest density.
    return math.sqrt(
        densities[cutoff_idx]
        * (densities[cutoff_idx - 1] if cutoff_idx else densities[0] / 9)
    )
