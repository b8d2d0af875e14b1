"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's training sample,
using a suffix automaton that takes one transition per byte. Each phrase costs the logarithm of the
sample size, and the language with the minimum description length in bits is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, row_number, xxhash64

from sectionqc.llm.arrays import (
    flatten_text_bytes,
    sizes_to_offsets,
    ragged_indices,
    slice_batches_by_bytes,
)
from sectionqc.llm.frames import doc_id, text_or_empty
from sectionqc.workspace import stage_as_parquet

# Texts are split into fixed-size lanes for vectorised parsing. Neither size affects the result.
_LANE_BYTES, _RUN_UP_BYTES = 512, 64
_MODEL_BYTES = 256 << 20
_SPACE, _FILLER = 32, 0
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of non-letter ASCII characters into one space.
    Return the concatenated bytes and the offset of each text."""
    data, offsets = flatten_text_bytes(pc.utf8_lower(texts), padding=1)
    data = np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8)
    is_space = data == _SPACE
    is_redundant = np.append(False, is_space[1:] & is_space[:-1])
    is_redundant[offsets] = False
    return data[~is_redundant][:-1], offsets - np.searchsorted(
        np.flatnonzero(is_redundant), offsets
    )


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's byte transitions. Paths from state 0 are the substrings of ``text``."""
    transitions = [{}]
    suffix_link = [-1]
    length = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


class Parser(NamedTuple):
    """A transition ``table`` with a row per state and a ``column`` per byte, plus the initial row."""

    table: np.ndarray
    column: np.ndarray
    first_row: int

    def phrases(self, lanes: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each column of ``lanes``. An unknown byte counts as one.

        A continuation lane must start in the previous lane's end state. Greedy parses synchronise
        quickly, so a warm-up over the previous lane's last bytes usually predicts that state.
        Lanes with a mispredicted start state are parsed again.
        """
        initial_rows = np.full(lanes.shape[1], self.first_row, np.int32)
        predicted_ends, _ = self._side_by_side(lanes[-_RUN_UP_BYTES:], initial_rows)
        starts = np.where(is_continuation, np.roll(predicted_ends, 1), initial_rows)
        ends, counts = self._side_by_side(lanes, starts)
        for lane in np.flatnonzero(is_continuation & (starts != np.roll(ends, 1))):
            while (
                lane < len(starts)
                and is_continuation[lane]
                and starts[lane] != ends[lane - 1]
            ):
                starts[lane] = ends[lane - 1]
                ends[lane], counts[lane] = self._alone(
                    lanes[:, lane], int(starts[lane])
                )
                lane += 1
        return counts

    def _side_by_side(
        self, lanes: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros_like(rows)
        for current_bytes in lanes:
            cells = self.table.take(rows + self.column.take(current_bytes))
            rows = cells >> 1
            counts += cells & 1
        return rows, counts

    def _alone(self, lane: np.ndarray, row: int) -> tuple[int, int]:
        table, count = memoryview(self.table), 0
        for column in self.column[lane].tolist():
            cell = table[row + column]
            row, count = cell >> 1, count + (cell & 1)
        return row, count


class LanguageModel(NamedTuple):
    """A sample's suffix automaton. ``moves`` packs state, next state and byte into 64 bits."""

    name: str
    sample_bytes: int
    moves: bytes

    def parser(self) -> Parser:
        """Build a table-driven parser that starts a new phrase on any missing transition."""
        transitions = np.frombuffer(self.moves, np.int64)
        state = transitions >> 36
        target = transitions >> 8 & 0xFFFFFFF
        byte = transitions & 0xFF
        alphabet = np.flatnonzero(np.bincount(byte))
        # Column 0 is for padding and column 1 for unknown bytes, which always end the phrase.
        column = np.ones(256, np.int32)
        column[_FILLER], column[alphabet] = 0, 2 + np.arange(len(alphabet))
        width = len(alphabet) + 2
        restart_state = target.max() + 1

        # A cell holds the next row's offset, doubled, plus 1 if the byte starts a new phrase.
        restart_row = np.full(width, 2 * width * restart_state + 1, np.int32)
        restart_row[0] -= 1
        restart_row[column[byte[state == 0]]] = 2 * width * target[state == 0] + 1
        table = np.tile(restart_row, restart_state + 1)
        table[state * width + column[byte]] = 2 * width * target
        return Parser(table, column, int(width * restart_state))


def _build_language_model(key: tuple, excerpts: pa.Table) -> pa.Table:
    sample = " ".join(excerpts.sort_by("lot")["excerpt"].to_pylist())
    text = normalise_texts(pa.array([sample]))[0].tobytes()
    transitions = [
        state << 36 | target << 8 | byte
        for state, outgoing in enumerate(build_suffix_automaton(text))
        for byte, target in outgoing.items()
    ]
    model = LanguageModel(
        key[0].as_py(), len(text), np.array(transitions, np.int64).tobytes()
    )
    return pa.Table.from_pylist([model._asdict()])


def fit_language_models(
    labelled_docs: DataFrame, sample_documents: int = 256, excerpt_chars: int = 400
) -> list[LanguageModel]:
    """Fit one automaton for each non-null ``lang`` that has a text containing a letter.

    Each model is trained on at most ``sample_documents`` distinct texts, sampled by hash. Each
    text contributes ``excerpt_chars`` characters from a hash-derived offset, so that long texts
    do not dominate. Raises ``ValueError`` if the models are too large to broadcast.
    """
    text = text_or_empty()
    text_hash = xxhash64(text_or_empty())
    start = pmod(text_hash, greatest(F.length(text) - excerpt_chars + 1, lit(1))) + 1
    excerpts = labelled_docs.filter(
        col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select(
        col("lang").cast("string").alias("lang"),
        text_hash.alias("lot"),
        text.substr(start.cast("int"), lit(excerpt_chars)).alias("excerpt"),
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled = []
        for batch in batches:
            rows = pa.Table.from_batches([*sampled, batch]).sort_by("lot")
            hashes = rows.select(["lang", "lot"]).to_pandas().drop_duplicates()
            sampled = rows.take(
                hashes.groupby("lang").head(sample_documents).index.values
            ).to_batches()
        yield from sampled

    hash_rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample = excerpts.mapInArrow(
        sample_partition, "lang string, lot long, excerpt string"
    ).distinct()
    sample = sample.withColumn("draw", hash_rank).filter(
        col("draw") <= sample_documents
    )
    schema = "name string, sample_bytes long, moves binary"
    models = stage_as_parquet(
        sample.groupBy("lang").applyInArrow(_build_language_model, schema)
    )
    if (models.agg(F.sum(F.length("moves"))).first()[0] or 0) > _MODEL_BYTES:
        raise ValueError(
            "The automata are too large to broadcast; lower sample_documents."
        )
    return sorted(
        LanguageModel(name, size, bytes(transitions))
        for name, size, transitions in models.collect()
    )


def compute_description_lengths(
    texts: pa.Array, models: list[LanguageModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits needed per text (rows) and model (columns), and the normalised byte lengths."""
    data, offsets = normalise_texts(texts)
    sizes = np.diff(offsets)
    lane_counts = np.maximum(-(-sizes // _LANE_BYTES), 1)
    text_idx, lane_idx = ragged_indices(lane_counts)
    lane_sizes = np.minimum(sizes[text_idx] - lane_idx * _LANE_BYTES, _LANE_BYTES)
    lanes = np.full((len(text_idx), _LANE_BYTES), _FILLER, np.uint8)
    lanes[np.tri(_LANE_BYTES + 1, _LANE_BYTES, -1, bool)[lane_sizes]] = data
    lanes, lane_offsets = (
        np.ascontiguousarray(lanes.T),
        sizes_to_offsets(lane_counts)[:-1],
    )
    # A phrase is encoded as either a position in the sample or a literal byte.
    bits = [
        np.add.reduceat(model.parser().phrases(lanes, lane_idx > 0), lane_offsets)
        * math.log2(model.sample_bytes + 256)
        for model in models
    ]
    return np.column_stack(bits), sizes


def identify_languages(docs: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the best model's ``bits_per_byte`` per row.

    Predictions depend only on the text. The score is the best model's normalised weight, where a
    model's weight halves for every extra phrase it needs. Ties go to the first entry in ``models``.
    Null texts, texts without letters, and all texts when ``models`` is empty are labelled ``und``,
    with a score of 0 and null ``bits_per_byte``.
    """
    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    if not models:
        undetermined = docs.select(
            doc_id(), lit("und"), lit(0.0), lit(None).cast("double")
        )
        return undetermined.toDF("doc_id", "lang_pred", "score", "bits_per_byte")
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in models]
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_models = [LanguageModel(*fields) for fields in broadcast_models.value]
        labels = pa.array([*(model.name for model in local_models), "und"])
        phrase_bits = np.log2([model.sample_bytes + 256 for model in local_models])
        for batch in slice_batches_by_bytes(batches, "text", 16 << 20):
            bits, sizes = compute_description_lengths(batch["text"], local_models)
            best_idx = bits.argmin(axis=1)
            min_bits = bits.min(axis=1)
            score = 1 / np.exp2(
                (min_bits[:, None] - bits) / phrase_bits[best_idx, None]
            ).sum(axis=1)
            has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(
                        np.where(has_letter, best_idx, len(local_models))
                    ),
                    "score": score * has_letter,
                    "bits_per_byte": pa.array(
                        min_bits / np.maximum(sizes, 1), mask=~has_letter
                    ),
                }
            )

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        predict_partition, schema
    )
