"""Word shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

The leading bits of a shingle's hash select its bucket. Each bucket's minimum hash is stored in a
16-bit register with a floating-point encoding: the leading-zero count and the next ten bits.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallybridge.llm.batches import (
    as_bytes,
    group_indices,
    mix64,
    split_words,
    is_run_start,
)
from tallybridge.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_VALUE_BITS = 52

N_REGISTERS = 2**_BUCKET_BITS
REGISTER = np.dtype("<u2")

SKETCH_TYPE = "struct<n_shingles long, set_digest binary, registers binary>"

# A fixed random probe order for each bucket; row k holds the k-th probe of every bucket.
_DENSIFICATION_ORDER = np.ascontiguousarray(
    mix64(np.arange(1, N_REGISTERS**2 + 1, dtype=np.uint64))
    .reshape(N_REGISTERS, N_REGISTERS)
    .argsort(axis=0),
    np.uint8,
)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer words than a shingle has one shingle; a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = as_bytes(words.vocabulary)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words.ids) + (len(texts) + 1) * shingle_words, np.uint64)
    positions = np.arange(len(words.ids)) + group_indices(words.counts) * shingle_words
    padded[positions] = word_hashes[words.ids]
    shingles = np.zeros(len(padded) - shingle_words, np.uint64)
    for shift in range(shingle_words):
        shingles = mix64(shingles + padded[shift : shift + len(shingles)])

    starts = (words.counts + shingle_words).cumsum() - words.counts - shingle_words
    lengths = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(shingles[start : start + n]) for start, n in zip(starts, lengths)
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_hashes]


def build_sketches(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Build each text's sketch: the size, 128-bit digest and registers of its shingle set."""
    shingle_sets = build_shingle_sets(texts, shingle_words)
    columns = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "set_digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "registers": pa.array(
            map(np.ndarray.tobytes, compute_registers(shingle_sets)), pa.binary()
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def compute_registers(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of densified registers per shingle set.

    An empty bucket copies the first non-empty bucket in its probe order (Shrivastava, 2017), so
    two sets match in any register with probability equal to their similarity, even for small sets.
    """
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    register_idx = group_indices(sizes) * N_REGISTERS + (
        hashes >> (64 - _BUCKET_BITS)
    ).astype(np.int64)
    is_bucket_min = is_run_start(register_idx)
    values = hashes[is_bucket_min] << _BUCKET_BITS >> (64 - _VALUE_BITS)
    fraction, n_bits = np.frexp(values.clip(1))
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)

    sparse = np.zeros(len(shingle_sets) * N_REGISTERS, REGISTER)
    sparse[register_idx[is_bucket_min]] = (
        _VALUE_BITS - n_bits + 1
    ) << _MANTISSA_BITS | mantissa
    registers = sparse.copy()
    empty_idx = np.flatnonzero((sparse == 0) & np.repeat(sizes > 0, N_REGISTERS))
    for probe_buckets in _DENSIFICATION_ORDER:
        if not empty_idx.size:
            break
        bucket = empty_idx & (N_REGISTERS - 1)
        registers[empty_idx] = copied = sparse[
            empty_idx - bucket + probe_buckets[bucket]
        ]
        empty_idx = empty_idx[copied == 0]
    return registers.reshape(len(shingle_sets), N_REGISTERS)


def leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the distribution of a register's leading-zero count for each set size."""
    load_factor = sizes[:, None] / N_REGISTERS
    cdf = np.expm1(-load_factor * 0.5 ** np.arange(_VALUE_BITS)) / np.expm1(
        -load_factor
    )
    return cdf[:, :-1] - cdf[:, 1:]


def corrected_similarity(
    match_rates: np.ndarray, probs: np.ndarray, other_probs: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from register match rates, corrected for random collisions.

    Different hashes collide when both their leading-zero counts and their mantissas match.
    ``probs`` and ``other_probs`` are the sets' ``leading_zero_probabilities``.
    """
    collision_prob = other_probs @ probs / 2**_MANTISSA_BITS
    return (match_rates - collision_prob) / (1 - collision_prob)
