"""Word shape and repetition features for any whitespace-delimited language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pawledger.llm.words import HASH_MULTIPLIER, TokenizedTexts, split_words

# Character class bit flags. A word's shape is the bitwise OR of its characters' flags.
LOWER, UPPER, NON_ASCII, DIGIT, STOP, PAUSE, EXCLAMATION, SYMBOL = (
    1 << bit for bit in range(8)
)
LETTER = LOWER | UPPER | NON_ASCII

REPEAT_WINDOW_WORDS = 4
PHRASE_WORDS = 3
FUNCTION_WORD_BYTES = 3

_CHAR_CLASSES = {
    0: b" \t\n\v\f\r",
    LOWER: range(ord("a"), ord("z") + 1),
    UPPER: range(ord("A"), ord("Z") + 1),
    NON_ASCII: range(128, 256),
    DIGIT: b"0123456789",
    STOP: b".?",
    PAUSE: b",;:'\"()-",
    EXCLAMATION: b"!",
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class in _CHAR_CLASSES
            if byte in _CHAR_CLASSES[char_class]
        ),
        SYMBOL,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class WordFeatures:
    """Per-word character class bitmasks (``shapes``) and repetition flags.

    ``stutters`` flags a repeat of the previous word, ``echoes`` a repeat within the last
    ``REPEAT_WINDOW_WORDS`` words, and ``repeats_phrase`` the end of an n-gram seen earlier in the text.
    """

    words: TokenizedTexts
    shapes: np.ndarray
    stutters: np.ndarray
    echoes: np.ndarray
    repeats_phrase: np.ndarray

    def has(self, char_classes: int) -> np.ndarray:
        return self.shapes & char_classes != 0


def extract_word_features(texts: pa.Array) -> WordFeatures:
    words = split_words(texts)
    shapes = np.bitwise_or.reduceat(
        np.frombuffer(words.data.translate(_BYTE_TO_CHAR_CLASS), np.uint8), words.starts
    )
    lagged_hashes = [
        _lag(words.hashes, words, offset)
        for offset in range(1, REPEAT_WINDOW_WORDS + 1)
    ]
    lag_matches = [words.hashes == hashes for hashes in lagged_hashes]

    phrase_hashes = words.hashes + words.owners.view(np.uint64)
    for hashes in lagged_hashes[: PHRASE_WORDS - 1]:
        phrase_hashes = phrase_hashes * HASH_MULTIPLIER + hashes
    # Pack the word index into the low bits so one sort puts each phrase's first occurrence before its duplicates.
    index_bits = np.uint64(len(phrase_hashes).bit_length())
    sorted_keys = np.sort(
        phrase_hashes << index_bits | np.arange(len(phrase_hashes), dtype=np.uint64)
    )
    duplicate_keys = sorted_keys[1:][
        sorted_keys[1:] >> index_bits == sorted_keys[:-1] >> index_bits
    ]
    repeats_phrase = np.zeros(len(phrase_hashes), bool)
    repeats_phrase[duplicate_keys & ((np.uint64(1) << index_bits) - np.uint64(1))] = (
        True
    )
    return WordFeatures(
        words, shapes, lag_matches[0], np.any(lag_matches, axis=0), repeats_phrase
    )


def _lag(values: np.ndarray, words: TokenizedTexts, offset: int) -> np.ndarray:
    """Return the value ``offset`` words before each word in the same text, or 0 if there is none."""
    shifted = np.concatenate((np.zeros(offset, values.dtype), values))
    shifted[words.bounds[:-1, None] + np.arange(offset)] = 0
    return shifted[: len(values)]


def hashed_features(features: WordFeatures, hash_bits: int) -> np.ndarray:
    """Return a matrix of hashed feature counts, one row per text, normalized by word count.

    The features are a word's shape and length, its shape bigram with the previous word, its
    repetition flags, and the word itself if it is short enough to be a function word.
    """
    words = features.words
    shapes = features.shapes.astype(np.uint64)
    feature_groups = (
        shapes << 8 | np.minimum(words.lengths >> 2, 7).view(np.uint64),
        shapes << 8 | _lag(shapes, words, 1),
        features.stutters
        + np.uint64(2) * features.echoes
        + np.uint64(4) * features.repeats_phrase,
        words.hashes * (words.lengths <= FUNCTION_WORD_BYTES),
    )
    row_offsets = words.owners << hash_bits
    matrix_size = len(words.counts) << hash_bits
    counts = np.zeros(matrix_size)
    for group_id, values in enumerate(feature_groups, start=1):
        buckets = (values + np.uint64(group_id << 16)) * HASH_MULTIPLIER >> np.uint64(
            64 - hash_bits
        )
        counts += np.bincount(
            row_offsets + buckets.view(np.int64), minlength=matrix_size
        )
    return counts.reshape(-1, 1 << hash_bits) / np.maximum(words.counts, 1)[:, None]
