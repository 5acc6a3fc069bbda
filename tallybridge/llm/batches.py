"""Helpers for processing Arrow text batches in size-bounded chunks inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybridge.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Intermediate arrays are many times larger than the text; this size keeps them in the CPU cache.
CHUNK_BYTES = 2**19

_BYTES_PER_ROW = 256


class TokenizedTexts(NamedTuple):
    """Words of a text batch as ordered ``ids`` into ``vocabulary``, with ``counts`` per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about ``max_bytes`` of text. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
    starts = np.flatnonzero(is_run_start(sizes.cumsum() // max_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def make_text_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` in chunks. Input texts must not be null."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            function(*[texts[chunk] for texts in columns])
            for chunk in iter_chunks(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, result_type)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of UTF-8 ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each item's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each item's index within its group, given the sizes of contiguous groups."""
    return np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
