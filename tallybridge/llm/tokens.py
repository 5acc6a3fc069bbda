"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallybridge.llm.batches import as_bytes, iter_chunks, split_words
from tallybridge.llm.corpus import text_or_empty
from tallybridge.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ID_BYTES = 4

# About a million words per Python worker. Common words are seen first, so there is no eviction.
_MAX_CACHE_BYTES = 40 * 2**20
_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_WORD_CHUNK_BYTES = 2**22
_TEXTS_PER_CALL = 512


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def tokenize(
    docs: DataFrame, path: str, eos_id: int, max_length: int, by_word: bool = False
) -> DataFrame:
    """Tokenize documents into one row per piece: doc_id, piece, start, length and ids.

    ``ids`` holds little-endian 32-bit token ids. ``eos_id`` is appended to every document, so a
    null or empty text yields one token. Only documents longer than ``max_length`` are split.
    Every input row is tokenized, regardless of its ``doc_id``.

    ``path`` is a ``tokenizers`` library file and only needs to exist on the driver. If the
    tokenizer drops whitespace and never merges across it, ``by_word`` produces the same ids
    several times faster by encoding each distinct word once.
    """
    # Python workers reuse broadcast values, so the word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(path), [])
    )
    piece_bytes = max_length * ID_BYTES
    eos_bytes = array("I", [eos_id]).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, cache = broadcast_state.value
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for rows in iter_chunks(batch["text"], _WORD_CHUNK_BYTES):
                texts = batch["text"][rows]
                if by_word:
                    encoded = _encode_by_word(tokenizer, texts, cache)
                else:
                    encoded = _encode(tokenizer, texts.to_pylist())
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    [ids + eos_bytes for ids in encoded],
                    piece_bytes,
                )
            pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    return [
        array("I", encoding.ids).tobytes()
        for batch in batched(texts, _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: list[pa.Table]
) -> np.ndarray:
    words = split_words(texts)
    vocab_token_ids = _encode_vocabulary(
        tokenizer, words.vocabulary.cast(pa.large_string()), cache
    )
    offsets = np.append(0, words.counts.cumsum())
    ids_per_text = pa.LargeListArray.from_arrays(
        offsets, vocab_token_ids.take(words.ids)
    )
    return as_bytes(pc.binary_join(ids_per_text, pa.scalar(b"", pa.large_binary())))


def _encode_vocabulary(
    tokenizer: Tokenizer, words: pa.Array, cache: list[pa.Table]
) -> pa.Array:
    """Return token ids for distinct words. Cache misses are encoded, and cached if there is room."""
    cached = pa.concat_tables([_CACHE_SCHEMA.empty_table(), *cache])
    # Build the hash table on the smaller input and probe it with the much larger cache.
    word_indices = pc.index_in(cached["word"], value_set=words)
    hit_indices = word_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(words)), hit_indices)
    new_words = words.take(miss_indices)
    new_ids = _encode(tokenizer, new_words.to_numpy(zero_copy_only=False))
    new_entries = pa.table([new_words, new_ids], schema=_CACHE_SCHEMA)
    if miss_indices.size and cached.nbytes < _MAX_CACHE_BYTES:
        cache[:] = [pa.concat_tables([cached, new_entries]).combine_chunks()]
    token_ids = pa.concat_tables([cached.filter(word_indices.is_valid()), new_entries])[
        "ids"
    ].combine_chunks()
    return token_ids.take(np.concatenate([hit_indices, miss_indices]).argsort())


def _split_into_pieces(
    doc_ids: pa.Array, documents: Sequence[bytes], piece_bytes: int
) -> pa.RecordBatch:
    rows, starts, pieces = zip(
        *(
            (row, start, ids[start : start + piece_bytes])
            for row, ids in enumerate(documents)
            for start in range(0, len(ids), piece_bytes)
        )
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(list(rows)),
            "piece": (np.array(starts) // piece_bytes).astype(np.int32),
            "start": np.array(starts) // ID_BYTES,
            "length": np.array([len(piece) for piece in pieces]) // ID_BYTES,
            "ids": pa.array(pieces, pa.binary()),
        }
    )
