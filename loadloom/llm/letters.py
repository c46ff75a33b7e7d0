"""Normalise texts to sequences of lower-case letters for the language and toxicity models."""

import sys
import unicodedata

import numpy as np
import pyarrow as pa

from loadloom.llm.arrays import to_code_points, lengths_to_offsets

BLANK = 0

# The code point range containing the accents and vowel signs of alphabetic scripts.
_COMBINING_MARK_RANGE = range(0x300, 0x2000)


class Alphabet:
    """Distinguishes word characters (letters and combining marks of any script) from all other characters."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self.is_letter = np.char.isalpha(code_points.view("U1"))
        self._symbols = np.where(self.is_letter, code_points, BLANK)
        marks = [
            code_point
            for code_point in _COMBINING_MARK_RANGE
            if unicodedata.category(chr(code_point)).startswith("M")
        ]
        self._symbols[marks] = marks

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return lower-cased code points and per-text offsets, with one ``BLANK`` before, between and after words."""
        padded = [f" {text.lower()} " for text in texts.to_pylist()]
        starts = lengths_to_offsets([len(text) for text in padded])[:-1]
        symbols = self._symbols[to_code_points("".join(padded))]
        keep_mask = symbols != BLANK
        keep_mask[1:] |= symbols[:-1] != BLANK
        keep_mask[starts] = True
        return symbols[keep_mask], lengths_to_offsets(
            np.add.reduceat(keep_mask, starts, dtype=np.int64)
        )
