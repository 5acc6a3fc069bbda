"""Document-level quality signals for any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybridge.llm.batches import (
    TokenizedTexts,
    as_bytes,
    group_indices,
    mix64,
    split_words,
    is_run_start,
)
from tallybridge.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_N_WORD_KINDS = 5
_PHRASE_LENGTHS = (1, 2, 5)

N_SIGNALS = len(_BYTE_CLASSES) + _N_WORD_KINDS + len(_PHRASE_LENGTHS) + 2


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Compute ``N_SIGNALS`` values between 0 and 1 for each text.

    The signals are the fractions of each byte class, each word category, repeated n-grams and
    consecutive duplicate words, plus the inverse word count. A square root transform spreads out
    small values.
    """
    words = split_words(texts)
    text_indices = group_indices(words.counts)
    repeats_previous = ~(is_run_start(words.ids) | is_run_start(text_indices))
    matches_by_signal = [
        *(text_indices[mask[words.ids]] for mask in _word_kinds(words.vocabulary)),
        *_repeated_phrases(words, text_indices),
        text_indices[repeats_previous],
    ]
    counts = [
        np.bincount(matches, minlength=len(texts)) for matches in matches_by_signal
    ]
    word_ratios = (
        np.column_stack([*counts, np.ones(len(texts))]) / words.counts.clip(1)[:, None]
    )
    return np.sqrt(np.hstack([_byte_shares(texts), word_ratios]))


def _byte_shares(texts: pa.Array) -> np.ndarray:
    counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in as_bytes(texts)
        ]
    )
    class_counts = [
        counts[:, list(chars.encode())].sum(axis=1) for chars in _BYTE_CLASSES
    ]
    return np.column_stack(class_counts) / counts.sum(axis=1, keepdims=True).clip(1)


def _word_kinds(vocabulary: pa.Array) -> list[np.ndarray]:
    """Return word masks: short, long, uppercase, not purely alphabetic, digits/punctuation only."""
    trimmed = pc.ascii_trim(vocabulary, ".,;:\"'()")
    length = pc.utf8_length(trimmed)
    masks = (
        pc.less_equal(length, 3),
        pc.greater(length, 20),
        pc.and_(pc.utf8_is_upper(trimmed), pc.greater(length, 1)),
        pc.invert(pc.utf8_is_alpha(trimmed)),
        pc.equal(pc.ascii_trim(trimmed, string.punctuation + string.digits), ""),
    )
    return [mask.to_numpy(zero_copy_only=False) for mask in masks]


def _repeated_phrases(
    words: TokenizedTexts, text_indices: np.ndarray
) -> list[np.ndarray]:
    """For each n-gram length, return the text index of every n-gram already seen in that text."""
    repeats = []
    ngram_hashes = np.zeros(len(words.ids), np.uint64)
    for offset in range(max(_PHRASE_LENGTHS)):
        next_ids = words.ids[offset:].astype(np.uint64)
        ngram_hashes = mix64(ngram_hashes[: len(next_ids)] + next_ids + 1)
        if offset + 1 in _PHRASE_LENGTHS:
            end_text_indices = text_indices[offset:]
            within_text = end_text_indices == text_indices[: len(end_text_indices)]
            keys = np.sort(
                (end_text_indices.astype(np.uint64) << 48 | ngram_hashes >> 16)[
                    within_text
                ]
            )
            repeats.append((keys[~is_run_start(keys)] >> 48).astype(np.int64))
    return repeats
