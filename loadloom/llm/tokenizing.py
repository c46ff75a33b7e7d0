"""Compute token IDs and counts using vocabulary files from the ``tokenizers`` library."""

import hashlib
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from loadloom.llm.arrays import pack_binary, unpack_column
from loadloom.llm.frames import string_or_empty, cache_per_worker, with_computed_columns
from loadloom.llm.unit_cache import TOKEN_IDS, EncodingCache

_PART_SIZE = 2 << 20
_TEXTS_PER_CALL = 256
# Sample texts covering every kind of split point that ``_mark_word_starts`` produces.
_PROBE_TEXTS = [
    "The end. New words, e.g. 1,234.5 of them...\nIt's done.\n\nNo,  it isn't:\t\tsee a.b, (c) .\r\n",
    "  of the, in the.  x \n y\n\n\nz   été à Zürich, привет мир 你好 \u00a0 a\u3000 b.' s ",
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_version(path: str) -> str:
    """Return the file's stem plus a content hash, so that any vocabulary change produces a new version."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def with_token_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids``, the token IDs of the full ``text`` packed as little-endian unsigned 32-bit integers.

    Null text is treated as empty, and no special tokens are added. Executors do not need access to ``tokenizer_path``.
    """
    get_encoder = _make_encoder_getter(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = get_encoder().encode(texts)
        return [
            pack_binary(
                ids.values.to_numpy().astype("<u4"),
                ids.offsets.to_numpy().astype(np.int64),
            )
        ]

    return with_computed_columns(
        docs, string_or_empty("text"), encode_batch, "ids binary", _PART_SIZE
    )


def with_token_count(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of token IDs that ``with_token_ids`` would produce."""
    get_encoder = _make_encoder_getter(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> list:
        return [get_encoder().encode(texts).value_lengths().cast(pa.int64())]

    return with_computed_columns(
        docs, string_or_empty("text"), count_batch_tokens, "n_tokens bigint", _PART_SIZE
    )


class WordEncoder:
    """Encodes texts word by word with a cache, falling back to whole texts if probing shows that tokens span words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = EncodingCache(self._whole)
        probe_texts = _PROBE_TEXTS + [
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_words = self._word_by_word(pa.array(probe_texts)).equals(
            self._whole(probe_texts)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._word_by_word(texts)
            if self.by_words
            else self._whole(texts.to_pylist())
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = unpack_column(texts)
        return self._cache.encode(data, offsets, _mark_word_starts(data, offsets))

    def _whole(self, texts: list[str]) -> pa.ListArray:
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return pa.array(ids, TOKEN_IDS)


def _mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark split points: a space before a word, whitespace after visible ASCII, a period or comma after an ASCII letter."""
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    # In UTF-8, non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3.
    can_start_word = is_visible_ascii | ((data > 0xC2) & (data < 0xE1)) | (data > 0xE3)
    can_start_word[offsets[offsets < len(data)]] = False
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = (data[:-1] == 0x20) & can_start_word[1:]
    is_start[1:] |= (is_visible_ascii[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    return is_start


def _make_encoder_getter(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], WordEncoder]:
    broadcast_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def build_encoder() -> WordEncoder:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return WordEncoder(broadcast_json.value)

    return cache_per_worker(spark, build_encoder)
