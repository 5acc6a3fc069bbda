"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed byte n-grams, counted over all labelled documents.
Expectation-maximisation (EM) estimates a document's mixture weights for a set of languages. The set
starts with the most likely language and grows greedily while the likelihood gain exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybridge.llm.batches import as_bytes, iter_chunks, make_text_udf, is_run_start
from tallybridge.llm.corpus import text_or_empty
from tallybridge.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# Together these cap the broadcast model at 128 MB (0.5 MB per language).
MAX_LANGUAGES = 256
_BUCKET_BITS = 17

_N_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 4

# Weight of the shared background distribution, so that an unseen n-gram cannot rule out a language.
_SMOOTHING_WEIGHT = 0.02

# An extra language must raise the log likelihood by this multiple of log(n-gram count). It exceeds
# the Bayesian information criterion's 0.5 because each byte is part of ten n-grams.
_PENALTY = 5.0
_MIN_EM_GAIN = 0.1

_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_MIXTURE_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


class LanguageModel(NamedTuple):
    """Sorted language labels and the per-language probability of each n-gram bucket."""

    languages: list[str]
    likelihoods: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit n-gram distributions on rows with a non-null ``lang`` and a letter in ``text``."""
    labelled = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    ngram_counts = (
        labelled.mapInArrow(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(pc.unique(ngram_counts["lang"]).to_pylist())
    probs = np.zeros((_N_BUCKETS, len(languages)), np.float32)
    if languages:
        lang_idx = pc.index_in(ngram_counts["lang"], pa.array(languages)).to_numpy()
        probs[ngram_counts["bucket"].to_numpy(), lang_idx] = ngram_counts[
            "n"
        ].to_numpy()
        probs /= probs.sum(axis=0, dtype=np.float64)
        background = (probs.mean(axis=1, keepdims=True) + 1 / _N_BUCKETS) / 2
        probs = (1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT * background
    return LanguageModel(languages, probs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, ``lang_pred``, ``score`` and a ``mixture`` of (lang, share) per input row.

    The mixture is sorted by descending share, then by name; ``lang_pred`` and ``score`` come from
    its first entry. The result is "und" with score 0 and an empty mixture if the text is null or
    has no letters, or if the model has no languages. Ids do not affect predictions. Empty input
    gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_mixtures(texts: pa.Array) -> pa.Array:
        languages, likelihoods = broadcast_model.value
        mixtures = [
            (
                _select_mixture(_hash_ngrams(text), likelihoods)
                if text and languages
                else []
            )
            for text in _normalise_texts(texts)
        ]
        return pa.array(
            [[(languages[i], share) for i, share in mix] for mix in mixtures],
            _MIXTURE_TYPE,
        )

    predict_udf = make_text_udf(
        predict_mixtures, "array<struct<lang string, share double>>"
    )
    top_language = F.get("mixture", 0)
    return docs.select("doc_id", predict_udf(text_or_empty()).alias("mixture")).select(
        "doc_id",
        F.coalesce(top_language["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(top_language["share"], F.lit(0.0)).alias("score"),
        "mixture",
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase and collapse ASCII non-letters to one space. Texts without letters become empty."""
    has_letter = pc.match_substring_regex(texts, r"\pL").to_pylist()
    return [
        b" ".join(text.translate(_LETTERS_ONLY).split()) if is_valid else b""
        for text, is_valid in zip(as_bytes(pc.utf8_lower(texts)), has_letter)
    ]


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Return the hash buckets of the 1- to 4-byte n-grams starting at each position."""
    padded = b" " + text + b" " * (_MAX_NGRAM_LENGTH - 1)
    windows = np.ndarray(len(text) + 1, "<u4", padded, strides=1).copy()
    ngrams = np.concatenate(
        [windows & (256**n - 1) for n in range(1, _MAX_NGRAM_LENGTH + 1)]
    )
    ngrams *= np.uint32(0x9E3779B1)
    return ngrams >> (32 - _BUCKET_BITS)


def _count_buckets(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets and their counts."""
    ngrams = np.sort(ngrams)
    starts = np.flatnonzero(is_run_start(ngrams))
    return ngrams[starts], np.append(starts[1:], len(ngrams)) - starts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_N_BUCKETS, np.int64))
    for batch in batches:
        for row_slice in iter_chunks(batch["text"]):
            chunk = batch[row_slice]
            for lang, text in zip(
                chunk["lang"].to_pylist(), _normalise_texts(chunk["text"])
            ):
                if text:
                    buckets, n = _count_buckets(_hash_ngrams(text))
                    counts[lang][buckets] += n
    for lang, n in counts.items():
        seen = np.flatnonzero(n)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(seen)), "bucket": seen, "n": n[seen]}
        )


def _select_mixture(ngrams: np.ndarray, model: np.ndarray) -> list[tuple[int, float]]:
    """Select languages by penalised likelihood and return (index, share), largest share first."""
    buckets, counts = _count_buckets(ngrams)
    likelihoods = model.take(buckets, axis=0).T.astype(float, order="C")
    counts = counts * 1.0
    lang_logliks = np.log(likelihoods) @ counts
    selected = [int(lang_logliks.argmax())]
    shares = np.ones(1)
    loglik = lang_logliks.max()
    penalty = _PENALTY * np.log(len(ngrams))
    while len(selected) < len(likelihoods):
        # Try the language that gives the highest log likelihood when added with a 10% share.
        scores = (
            np.log(0.9 * shares @ likelihoods[selected] + 0.1 * likelihoods) @ counts
        )
        scores[selected] = -np.inf
        trial_langs = [*selected, int(scores.argmax())]
        initial_shares = np.append(0.9 * shares, 0.1)
        trial_shares, trial_loglik = _fit_shares_em(
            likelihoods[trial_langs], counts, initial_shares
        )
        if trial_loglik - penalty <= loglik:
            break
        selected = trial_langs
        shares = trial_shares
        loglik = trial_loglik
    return sorted(
        zip(selected, shares.clip(0, 1).tolist()), key=lambda pair: (-pair[1], pair[0])
    )


def _fit_shares_em(
    likelihoods: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the mixture shares with EM and return them with the log likelihood at convergence."""
    loglik, total = -np.inf, counts.sum()
    while True:
        mixture_probs = shares @ likelihoods
        loglik, prev_loglik = np.log(mixture_probs) @ counts, loglik
        if loglik - prev_loglik < _MIN_EM_GAIN:
            return shares, loglik
        shares = shares * (likelihoods @ (counts / mixture_probs)) / total
