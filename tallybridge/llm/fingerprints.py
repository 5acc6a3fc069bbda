"""Similarity digests from statistically improbable features (after Roussev, 2010).

Entropy is computed for every 32-byte sliding window, and entropy levels are ranked by corpus
frequency. Each run of 32 windows votes for its rarest, and windows with enough votes are selected
as features. Features are inserted in order into a sequence of small Bloom filters. Digests are
compared by bit overlap.
"""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybridge.llm.batches import (
    as_bytes,
    iter_chunks,
    make_text_udf,
    positions_in_group,
    mix64,
    is_run_start,
)
from tallybridge.llm.corpus import text_or_empty
from tallybridge.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW = 32
MIN_VOTES = 8
N_LEVELS = 1_001

FILTER_BITS = 2_048
FEATURES_PER_FILTER = 128
_BITS_PER_FEATURE = 5

# Windows below this entropy level are mostly one repeated byte. They make poor features, so they
# rank last.
_WEAK_LEVEL = 100

# Overlap counts only if it exceeds the expected random overlap by this many standard deviations.
_SIGNIFICANCE = 4

_BLOCK = 2**16

# c * log2(c) for each count c of a byte in a window, in fixed point so that sums are exact.
_ENTROPY_TERMS = np.array(
    [round(c * np.log2(max(c, 1)) * 1024) for c in range(WINDOW + 1)], np.int32
)


def fit_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy levels by their frequency across all windows in the corpus; 0 is the rarest.

    Store the ranks with the fingerprints: only those built with the same ranks are comparable.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_levels, "level long, n long")
    counts = np.zeros(N_LEVELS)
    for level, n in partial_counts.groupBy("level").sum("n").collect():
        counts[level] = n
    counts[:_WEAK_LEVEL] = np.inf
    return counts.argsort(stable=True).argsort().astype(np.int32)


def fingerprint_documents(
    docs: DataFrame, rarity_ranks: np.ndarray | None = None
) -> DataFrame:
    """Add or replace the ``fingerprint`` column. Rarity ranks are fitted on ``docs`` by default.

    Ids are not used, so null and duplicate ids pass through. Empty input gives empty output.
    """
    rarity_ranks = fit_rarity_ranks(docs) if rarity_ranks is None else rarity_ranks
    return docs.withColumn("fingerprint", fingerprint(text_or_empty(), rarity_ranks))


def fingerprint(text: Column, rarity_ranks: np.ndarray) -> Column:
    """Return the Base64-encoded digest of a full text, about a fifth of the text's size.

    Identical texts have identical digests. A text shorter than a window has a single feature. Null
    and empty texts have an empty digest.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return _encode_base64(compute_digests(as_bytes(texts), rarity_ranks))

    return make_text_udf(fingerprint_batch, "string")(F.coalesce(text, F.lit("")))


def likeness(left: Column, right: Column) -> Column:
    """Return fingerprint similarity: 1 if equal, about 0 if unrelated. Null is treated as empty."""

    def score_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            map(base64.b64decode, as_bytes(left_batch)),
            map(base64.b64decode, as_bytes(right_batch)),
        )
        return pa.array([digest_similarity(*pair) for pair in pairs])

    return make_text_udf(score_batch, "double")(
        F.coalesce(left, F.lit("")), F.coalesce(right, F.lit(""))
    )


def compare_texts(
    text: Column, other_texts: Sequence[Column], rarity_ranks: np.ndarray
) -> Column:
    """Fingerprint ``text`` and ``other_texts``, and score ``text`` against each of the others.

    Returns a struct of ``fingerprints`` (``text`` first) and ``likeness`` scores. This combines
    ``fingerprint`` and ``likeness`` in one pass, digesting each distinct text once per batch.
    """

    def compare_batch(*columns: pa.Array) -> pa.Array:
        rows = list(zip(*map(as_bytes, columns)))
        distinct_texts = list({text for row in rows for text in row})
        digests = dict(
            zip(distinct_texts, compute_digests(distinct_texts, rarity_ranks))
        )
        encoded = _encode_base64([digests[text] for row in rows for text in row])
        fingerprints = pa.ListArray.from_arrays(
            range(0, len(encoded) + 1, len(columns)), encoded
        )
        scores = [
            [digest_similarity(digests[query], digests[text]) for text in rest]
            for query, *rest in rows
        ]
        fields = [fingerprints, pa.array(scores, pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(fields, ["fingerprints", "likeness"])

    compare_udf = make_text_udf(
        compare_batch, "struct<fingerprints array<string>, likeness array<double>>"
    )
    return compare_udf(
        *[F.coalesce(column, F.lit("")) for column in (text, *other_texts)]
    )


def compute_digests(texts: Sequence[bytes], rarity_ranks: np.ndarray) -> list[bytes]:
    """Build each text's sequence of Bloom filters from the first occurrence of each feature."""
    data, is_window, ends = _concat_with_padding(texts)
    starts = np.concatenate(
        [[], *_select_feature_windows(data, is_window, rarity_ranks)]
    ).astype(np.int64)
    hashes = np.zeros(len(starts), np.uint64)
    for word64 in sliding_window_view(data, WINDOW)[starts].view("<u8").T:
        hashes = mix64(hashes + word64 + 1)
    text_idx = np.searchsorted(ends, starts, side="right")
    first_idx = np.sort(
        np.unique(hashes + text_idx.astype(np.uint64), return_index=True)[1]
    )
    hashes = hashes[first_idx]
    text_idx = text_idx[first_idx]

    n_features = np.bincount(text_idx, minlength=len(texts))
    offsets = np.append(
        0, np.ceil(n_features / FEATURES_PER_FILTER).astype(np.int64).cumsum()
    )
    filter_idx = (
        offsets[text_idx] + positions_in_group(n_features) // FEATURES_PER_FILTER
    )
    bits = np.zeros((offsets[-1], FILTER_BITS), bool)
    for _ in range(_BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, FILTER_BITS)
        bits[filter_idx, bit_idx] = True
    filters = np.packbits(bits, axis=1)
    return [filters[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]


def digest_similarity(digest_a: bytes, digest_b: bytes) -> float:
    """Return the fraction of both digests' set bits found in the other's best-matching filter.

    Each filter's overlap is normalised so that random overlap scores 0 and a full match scores 1.
    """
    if digest_a == digest_b or not digest_a or not digest_b:
        return float(digest_a == digest_b)
    left, right = (
        np.frombuffer(d, np.uint64).reshape(-1, FILTER_BITS // 64)
        for d in (digest_a, digest_b)
    )
    left_bits, right_bits = (
        np.bitwise_count(side).sum(1, float) for side in (left, right)
    )
    left_matched = 0.0
    right_best = np.zeros(len(right))
    step = _BLOCK // len(right) + 1
    for start in range(0, len(left), step):
        bits = left_bits[start : start + step, None]
        expected = bits * right_bits / FILTER_BITS
        excess = (
            np.bitwise_count(left[start : start + step, None] & right).sum(2) - expected
        )
        variance = expected * (1 - bits / FILTER_BITS) * (1 - right_bits / FILTER_BITS)
        excess[excess < _SIGNIFICANCE * np.sqrt(variance) + 1] = 0
        left_matched += (bits * excess / (bits - expected)).max(1).sum()
        right_best = np.maximum(right_best, (excess / (right_bits - expected)).max(0))
    return min(
        1.0,
        (left_matched + right_best @ right_bits) / (left_bits.sum() + right_bits.sum()),
    )


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Compute the Shannon entropy of every sliding window, quantised to levels 0 to 1000.

    Between consecutive windows, only the counts of the outgoing and incoming bytes change. Those
    counts are computed by comparing the data with shifted copies of itself.
    """
    matches_ahead, matches_behind = np.zeros((2, len(data)), np.uint8)
    for shift in range(1, WINDOW):
        is_match = (data[shift:] == data[:-shift]).view(np.uint8)
        matches_ahead[:-shift] += is_match
        matches_behind[shift:] += is_match
    term_deltas = np.diff(_ENTROPY_TERMS)
    deltas = term_deltas.take(matches_behind[WINDOW:]) - term_deltas.take(
        matches_ahead[:-WINDOW]
    )
    initial_sum = _ENTROPY_TERMS[np.bincount(data[:WINDOW])].sum(dtype=np.int32)
    sums = np.append(initial_sum, deltas).cumsum(dtype=np.int32)
    return (_ENTROPY_TERMS[WINDOW] - sums) * (N_LEVELS - 1) // _ENTROPY_TERMS[WINDOW]


def _concat_with_padding(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as one zero-padded buffer, a mask of valid window starts and end offsets."""
    texts = [text.ljust(WINDOW, b"\0") if text else text for text in texts]
    data = np.frombuffer(b"".join([bytes(WINDOW), *texts, bytes(2 * WINDOW)]), np.uint8)
    ends = WINDOW + np.cumsum([len(text) for text in texts])
    is_window = np.zeros(len(data), bool)
    for text, end in zip(texts, ends.tolist()):
        is_window[end - len(text) : end - WINDOW + 1] = True
    return data, is_window, ends


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_LEVELS, np.int64)
    for batch in batches:
        for row_slice in iter_chunks(batch["text"]):
            data, is_window, ends = _concat_with_padding(
                as_bytes(batch["text"][row_slice])
            )
            for start in range(0, ends[-1], _BLOCK):
                levels = entropy_levels(data[start : start + _BLOCK + WINDOW - 1])
                valid_levels = levels[is_window[start : start + len(levels)]]
                counts += np.bincount(valid_levels, minlength=N_LEVELS)
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"level": seen, "n": counts[seen]})


def _select_feature_windows(
    data: np.ndarray, is_window: np.ndarray, rarity_ranks: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield feature start offsets per block. Blocks overlap, so boundaries do not affect votes."""
    offset_bits = _BLOCK.bit_length()
    for start in range(0, len(data) - 3 * WINDOW, _BLOCK):
        ranks = rarity_ranks.take(
            entropy_levels(data[start : start + _BLOCK + 3 * WINDOW])
        )
        ranks[~is_window[start : start + len(ranks)]] = N_LEVELS
        rarest = ranks << offset_bits | np.arange(len(ranks), dtype=np.int32)
        for power in range(WINDOW.bit_length() - 1):
            rarest = np.minimum(rarest[: -(2**power)], rarest[2**power :])
        has_min_votes = rarest[: 1 - MIN_VOTES] == rarest[MIN_VOTES - 1 :]
        selected = rarest[: 1 - MIN_VOTES][
            has_min_votes & is_run_start(rarest[: 1 - MIN_VOTES])
        ]
        offsets = selected[selected >> offset_bits < N_LEVELS] % 2**offset_bits
        yield start + offsets[(offsets >= WINDOW) & (offsets < WINDOW + _BLOCK)].astype(
            np.int64
        )


def _encode_base64(digests: Sequence[bytes]) -> pa.Array:
    return pa.array([base64.b64encode(digest) for digest in digests], pa.string())
