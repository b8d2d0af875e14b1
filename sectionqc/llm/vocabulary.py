"""Tokenizer loading, and cached encoding for tokenizers that encode each word independently."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sectionqc.llm.arrays import to_list_array, sizes_to_offsets

_SEPARATOR = " ^ "
_WORDS_PER_CALL = 64


def read_tokenizer(path: str, base_dir: str | None = None) -> str:
    """Read a tokenizer's JSON, resolving a relative path against ``base_dir`` or TOKENIZER_DIR."""
    return Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off, so that it
    doesn't compete with other tasks for cores."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, without adding special tokens."""
    parts = [pa.array([], pa.list_(pa.uint32()))]
    for start in range(0, len(texts), 256):
        batch = texts[start : start + 256].to_pylist()
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        sizes = np.fromiter(map(len, ids), np.int64)
        parts.append(
            to_list_array(sizes, np.fromiter(chain.from_iterable(ids), np.uint32))
        )
    return pa.concat_arrays(parts)


class Encoder:
    """Encodes texts as token ids.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids. In
    that case up to ``remembered`` words are cached, and only cache misses are tokenized.
    """

    def __init__(self, definition: str, remembered: int = 1_000_000) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._remembered = remembered
        self._separator = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probes = pa.array([" It's\t a,\r\n\n2\v3\f. ", "It's", "a,", "2", "3", "."])
        text_ids, *word_ids = encode_texts(self._tokenizer, probes).to_pylist()
        self._by_word = (
            text_ids == list(chain.from_iterable(word_ids))
            and len(self._separator) == 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if not self._by_word:
            ids = encode_texts(self._tokenizer, texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        word_offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        pa.default_memory_pool().release_unused()
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        cache_misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        all_ids = pa.concat_arrays([self._ids, self._encode_words(cache_misses)])
        if len(all_ids) <= self._remembered and all_ids.nbytes <= 40 * self._remembered:
            self._words, self._ids = (
                pa.concat_arrays([self._words, cache_misses]),
                all_ids,
            )
        return all_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each batch of words as one text, halving the cost, then split on a separator.

        Falls back to per-word encoding if a word in the batch produces the separator's token id.
        """
        parts = [self._ids[:0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            text = _SEPARATOR.join([*batch.to_numpy(False), ""])
            (encoded,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.array(encoded.ids, np.uint32)
            is_word_token = ids != self._separator[0]
            ends = np.flatnonzero(~is_word_token)
            if len(ends) == len(batch):
                offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(offsets, ids[is_word_token]))
            else:
                parts.append(encode_texts(self._tokenizer, batch))
        return pa.concat_arrays(parts)


def make_encoder_factory(spark: SparkSession, definition: str) -> Callable[[], Encoder]:
    """Return a factory for a per-worker encoder, whose word cache is reused across tasks."""
    state_bc = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        worker_state = state_bc.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
