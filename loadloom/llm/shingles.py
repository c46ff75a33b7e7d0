"""Convert texts to sets of word shingles, sorted in a corpus-wide order with rare shingles first."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from xxhash import xxh3_64_intdigest

from loadloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parts,
    ranges,
    mark_run_starts,
)
from loadloom.llm.frames import (
    PART_SIZE,
    lot,
    map_batches,
    string_or_empty,
    cache_per_worker,
)

_HASH_BITS = 56
_RECURRING_RANK = 64
# Lower bound on the token of any shingle that occurs more than once in the sample.
MIN_RECURRING_TOKEN = _RECURRING_RANK << _HASH_BITS

_SAMPLE_FRACTION = 1 / 16
_MAX_COUNT_ENTRIES = 1 << 20
_SLOT_BITS = 24
# Odd multiplier for Fibonacci hashing: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Shingler:
    """Converts each text to the sorted tokens of its distinct shingles.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width``
    words yields one shingle, and a text with no words yields none. A token is the shingle's 56-bit hash with a
    rank in the high bits. Recurring shingles are ranked by frequency and sort after all others, which are ranked
    by the frequency of their words. Ranks only affect the selectivity of a set's prefix.
    """

    def __init__(self, width: int, hashes: np.ndarray, counts: np.ndarray):
        self._width = width
        self._levels = np.zeros(1 << _SLOT_BITS, np.uint8)
        np.maximum.at(
            self._levels, _hashes_to_slots(hashes), np.log2(counts).astype(np.uint8)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocab_hashes, word_ids, word_offsets = _hash_words(texts, self._width)
        hashes, starts, offsets = _hash_shingles(
            vocab_hashes[word_ids], word_offsets, self._width
        )
        prefix_sums = lengths_to_offsets(
            self._levels[_hashes_to_slots(vocab_hashes)][word_ids]
        )
        word_log_count_sums = prefix_sums[starts + self._width] - prefix_sums[starts]
        word_frequency_ranks = np.minimum(
            word_log_count_sums * 3 // self._width, _RECURRING_RANK - 1
        )
        shingle_log_counts = self._levels[_hashes_to_slots(hashes)]
        ranks = np.where(
            shingle_log_counts > 0,
            _RECURRING_RANK + shingle_log_counts,
            word_frequency_ranks,
        )
        tokens = ranks << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).view(np.int64)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:stop].sort()
        is_first_occurrence = mark_run_starts(tokens)
        is_first_occurrence[offsets[offsets < len(tokens)]] = True
        return (
            tokens[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )


def fit_shingler(
    docs: DataFrame, width: int, max_sample_size: int
) -> Callable[[], Shingler]:
    """Fit shingle ranks to word and shingle counts from a 1/16 sample of at most about ``max_sample_size`` documents."""

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch[0], PART_SIZE):
                vocab_hashes, word_ids, offsets = _hash_words(batch[0][part], width)
                hashes = np.append(
                    vocab_hashes[word_ids],
                    _hash_shingles(vocab_hashes[word_ids], offsets, width)[0],
                )
                yield pa.record_batch(
                    list(np.unique(hashes.view(np.int64), return_counts=True)),
                    ["hash", "count"],
                )

    sample = docs.filter(
        lot("doc_id") < min(_SAMPLE_FRACTION, max_sample_size / max(docs.count(), 1))
    )
    counts = map_batches(
        sample.select(string_or_empty("text").alias("text")),
        count_hashes,
        "hash bigint, count bigint",
    )
    recurring = (
        counts.groupBy("hash").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    top_counts = (
        recurring.orderBy(desc("count"), "hash").limit(_MAX_COUNT_ENTRIES).toArrow()
    )
    shingler = Shingler(
        width,
        top_counts["hash"].to_numpy().view(np.uint64),
        top_counts["count"].to_numpy(),
    )
    broadcast_shingler = docs.sparkSession.sparkContext.broadcast(shingler)
    return cache_per_worker(docs.sparkSession, lambda: broadcast_shingler.value)


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _hash_words(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words, each word's index into those hashes, and the per-text offsets.

    Short texts are padded to ``width`` words with the empty string, which never occurs as a real word.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0).to_numpy()
    vocab = [
        *encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        b"",
    ]
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    word_ids = np.insert(
        encoded.indices.to_numpy(),
        np.repeat(lengths_to_offsets(lengths)[1:], padding),
        len(vocab) - 1,
    )
    return (
        np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab)),
        word_ids,
        lengths_to_offsets(lengths + padding),
    )


def _hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's hash, the index of its first word, and the per-text offsets into the shingles."""
    _, starts = ranges(offsets[:-1], offsets[1:] - (width - 1))
    hashes = word_hashes[starts]
    for position in range(1, width):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[position:][
            starts
        ]
    return mix64(hashes), starts, np.searchsorted(starts, offsets)
