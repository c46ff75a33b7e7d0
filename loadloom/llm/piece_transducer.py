"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

It is a cascade of three transducers:

- The *normaliser* rewrites whitespace and prepends the word boundary marker to a text.
- The *lexicon* is a looping trie that reads a piece's characters and emits its id. An out-of-vocabulary
  character has a fallback arc, which emits the ids of its UTF-8 bytes.
- For a BPE model, the *merge constraint* assigns infinite weight to a piece that BPE would never
  produce after the previous one. Exactly one path then has finite weight, and it matches the BPE
  tokenisation (Berglund, Martens and van der Merwe, 2024). A unigram model uses only its piece weights.

Composing a text with the lexicon produces a lattice. The constraint is composed lazily during the
shortest-path search, which is vectorised across many words.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.arrays import (
    to_code_points,
    to_list_array,
    lengths_to_offsets,
    ranges,
    unpack_column,
)
from loadloom.llm.unit_cache import EncodingCache

WORD_BOUNDARY_MARKER = "\u2581"

_SYMBOL_BITS = 21
_END_OF_WORD = (1 << _SYMBOL_BITS) - 1
_NO_LABEL = -1


@dataclass(frozen=True)
class PieceModel:
    """The parsed contents of a model file. Word boundary markers are stored as spaces."""

    # The decoded bytes for each id.
    surfaces: list[bytes]
    # The id and score of each piece that can match text.
    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    marks_start: bool
    squeezes_spaces: bool


class Transducer:
    """A compiled model. Labels are token ids, or the vocabulary size plus the code point for fallback arcs."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._size = len(model.surfaces)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._rewrites = [
            ("^ +| +$", ""),
            ("  +", " "),
            (WORD_BOUNDARY_MARKER, " "),
            (" +$", ""),
        ]
        if not model.squeezes_spaces:
            self._rewrites = [(WORD_BOUNDARY_MARKER, " ")]

        transitions, final_labels = {}, {}
        self._weights = np.ones(self._size + 1)
        self._inside_piece = np.zeros(1 << 16, bool)
        for text, (label, score) in model.pieces.items():
            state = 0
            for symbol in text:
                state = transitions.setdefault(
                    state << _SYMBOL_BITS | ord(symbol), len(transitions) + 1
                )
            final_labels[state] = label
            self._weights[label] = 1 if model.is_bpe else -score
            piece_bytes = text.encode()
            self._inside_piece[
                [
                    first << 8 | second
                    for first, second in zip(piece_bytes, piece_bytes[1:])
                ]
            ] = True
        self._weights[-1] = self._weights.max() + 10
        self._arcs = pd.Index(list(transitions), dtype=np.int64)
        self._outputs = np.full(len(transitions) + 1, _NO_LABEL, np.int32)
        self._outputs[list(final_labels)] = list(final_labels.values())
        self._merges = lru_cache(1 << 16)(self._merges)
        self._weight_after = lru_cache(1 << 18)(self._weight_after)
        self._cache = EncodingCache(self.shortest_paths)

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Normalise texts to the form that ``decode`` returns."""
        for pattern, replacement in self._rewrites:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return texts

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids, splitting the search at byte pairs that no piece spans, where all paths converge."""
        texts = self.normalise(texts)
        if self._model.marks_start:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = unpack_column(texts)
        is_boundary = data & 0xC0 != 0x80
        is_boundary[1:] &= ~self._inside_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return self._cache.encode(data, offsets, is_boundary)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids with the inverted lexicon and normaliser, which have one path for each input."""
        labels = ids.flatten().fill_null(_NO_LABEL).to_numpy()
        labels = np.where(
            (labels >= 0) & (labels < self._size), labels, self._model.unknown_id
        )
        data, offsets = unpack_column(self._surfaces.take(labels))
        text_offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            text.tobytes().decode(errors="replace")
            for text in np.split(data, text_offsets[1:-1])
        )
        return pa.array(
            [text.removeprefix(" " * self._model.marks_start) for text in texts],
            pa.string(),
        )

    def shortest_paths(self, words: list[str]) -> pa.ListArray:
        """Return the token ids on the minimum-weight path through each word's lattice."""
        offsets = lengths_to_offsets([len(word) + 1 for word in words])
        start_states = offsets[:-1]
        final_states = offsets[1:] - 1
        symbols = to_code_points(" ".join(words) + " ").astype(np.int64)
        symbols[final_states] = _END_OF_WORD
        _, depths = ranges(np.zeros(len(words), int), np.diff(offsets))
        sources, targets, labels = self._compose(symbols)

        distances = np.where(depths == 0, 0, inf)
        prev_states, prev_labels = np.full((2, len(symbols)), _NO_LABEL)
        arcs_by_depth = np.argsort(depths[targets], kind="stable")
        depth_offsets = lengths_to_offsets(np.bincount(depths[targets]))
        for start, stop in zip(depth_offsets[1:-1], depth_offsets[2:]):
            arcs = arcs_by_depth[start:stop]
            source = sources[arcs]
            target = targets[arcs]
            label = labels[arcs]
            weights = distances[source] + self._weights.take(label, mode="clip")
            if self._model.is_bpe:
                pairs, inverse = np.unique(
                    prev_labels[source] << 32 | label, return_inverse=True
                )
                weights += np.fromiter(
                    map(self._weight_after, pairs.tolist()), float, len(pairs)
                )[inverse]
            np.minimum.at(distances, target, weights)
            is_best = weights == distances[target]
            prev_states[target[is_best]], prev_labels[target[is_best]] = (
                source[is_best],
                label[is_best],
            )

        on_path = np.zeros(len(symbols), bool)
        states = final_states[final_states > start_states]
        while len(states):
            on_path[states] = True
            states = prev_states[states]
            states = states[depths[states] > 0]
        return self._write(prev_labels[on_path], lengths_to_offsets(on_path)[offsets])

    def _compose(self, symbols: np.ndarray) -> np.ndarray:
        """Return the sources, targets and labels of the lattice's arcs. States are positions in ``symbols``."""
        sources = np.flatnonzero(symbols != _END_OF_WORD)
        states = np.zeros(len(sources), np.int64)
        arcs = [np.zeros((3, 0), np.int32)]
        while len(sources):
            length = len(arcs)
            states = (
                self._arcs.get_indexer(
                    states << _SYMBOL_BITS | symbols[sources + length - 1]
                )
                + 1
            )
            labels = self._outputs[states]
            if length == 1:
                labels = np.where(
                    labels == _NO_LABEL, self._size + symbols[sources], labels
                )
            has_label = labels != _NO_LABEL
            arcs.append(
                np.stack(
                    [
                        sources[has_label],
                        sources[has_label] + length,
                        labels[has_label],
                    ],
                    dtype=np.int32,
                )
            )
            sources = sources[states > 0]
            states = states[states > 0]
        return np.concatenate(arcs, axis=1)

    def _write(self, labels: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Convert labels to token ids, expanding fallback labels into UTF-8 byte ids."""
        is_fallback = labels >= self._size
        fallback_bytes = [
            chr(code_point).encode() for code_point in labels[is_fallback] - self._size
        ]
        widths = np.ones(len(labels), int)
        widths[is_fallback] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(labels, widths).astype(np.int32)
        ids[ids >= self._size] = [
            self._model.byte_ids[byte] for byte in b"".join(fallback_bytes)
        ]
        return to_list_array(ids, lengths_to_offsets(widths)[offsets])

    def _weight_after(self, packed_pair: int) -> float:
        """Return the merge constraint weight: 0 if BPE splits two labels' joined text into those labels, else infinity.

        The merges of both labels are replayed highest score first, with ties going to the leftmost. The pair is
        rejected as soon as a merge across their boundary would take priority.
        """
        prev_label, label = divmod(packed_pair, 1 << 32)
        right_steps = self._merges(label)
        if right_steps is None or prev_label == _NO_LABEL:
            return inf if right_steps is None else 0
        left_steps = iter(self._merges(prev_label))
        right_steps = iter(right_steps)
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._score(left_symbol + right_symbol)
            if boundary_score > left_score and boundary_score >= right_score:
                return inf
            if left_score == right_score == -inf:
                return 0
            if left_score >= right_score:
                _, left_symbol, left_score = next(left_steps)
            else:
                right_symbol, _, right_score = next(right_steps)

    def _merges(self, label: int) -> list[tuple[str, str, float]] | None:
        """Return the first symbol, last symbol and next merge score at each BPE step on a label's text.

        Returns None if the merges never produce the label.
        """
        symbols = list(
            self._model.surfaces[label].decode()
            if label < self._size
            else chr(label - self._size)
        )
        steps = []
        while True:
            scores = [
                self._score(first + second)
                for first, second in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return steps if len(symbols) == 1 else None
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _score(self, text: str) -> float:
        return self._model.pieces.get(text, (None, -inf))[1]
