"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds its letters: their
vectors are permuted by position and multiplied element-wise. A text's profile bundles (sums)
its trigram vectors, and a language's prototype bundles the profiles of its training texts.
The model size is therefore independent of the scripts and the number of distinct trigrams.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode

from loadloom.llm.arrays import mix64, parts, ranges
from loadloom.llm.frames import (
    lot,
    string_or_empty,
    cache_per_worker,
    with_computed_columns,
)
from loadloom.llm.letters import Alphabet
from loadloom.session import create_local_df

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 2_048

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
# Size limits for one matrix multiplication: bytes of text, number of texts, and distinct trigrams.
_PART_SIZE = 384 << 10
_PART_ROWS = 128
_GRAMS_AT_ONCE = 1_024
# Profiles are summed in fixed point (multiples of 1 / _STEPS), so the result is independent of summation order.
_STEPS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-prototype classifier with one unit-length prototype per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the nearest language for the full ``text``, and ``score``, its cosine similarity (0 to 1).

        Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
        Ties are broken by language name. Does not shuffle.
        """
        spark = docs.sparkSession
        labels = np.array([*self.languages, UNDETERMINED_LANGUAGE], object)
        prototypes = spark.sparkContext.broadcast(self.prototypes)
        get_alphabet = cache_per_worker(spark, Alphabet)

        def predict_batch(texts: pa.Array) -> list:
            best_indices = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            if len(prototypes.value):
                vectors, has_letter = compute_text_profiles(
                    texts, get_alphabet(), prototypes.value.shape[1]
                )
                similarities = (vectors[has_letter] @ prototypes.value.T).round(12)
                best_indices[has_letter], scores[has_letter] = similarities.argmax(
                    axis=1
                ), similarities.max(axis=1).clip(0, 1)
            return [pa.array(labels[best_indices], pa.string()), scores]

        return with_computed_columns(
            docs,
            string_or_empty("text"),
            predict_batch,
            "lang_pred string, score double",
            _PART_SIZE,
            _PART_ROWS,
        )


def fit_language_model(
    examples: DataFrame, dimensions: int = 2_048, texts_per_language: int = 2_000
) -> LanguageModel:
    """Fit a prototype for each non-null ``lang`` from its ``text`` values. Texts without letters are ignored.

    Languages with more than ``texts_per_language`` examples are downsampled to about that many.
    """
    if dimensions % 64 or dimensions < 64 * _NGRAM_SIZE:
        raise ValueError(
            f"dimensions must be a multiple of 64 and at least {64 * _NGRAM_SIZE}."
        )
    spark = examples.sparkSession
    labelled = examples.select("doc_id", col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} distinct values.")
    sampling_rates = create_local_df(
        spark,
        [(lang, texts_per_language / n) for lang, n in counts],
        "lang string, rate double",
    )
    sample = labelled.join(broadcast(sampling_rates), "lang").filter(
        lot("doc_id") < col("rate")
    )
    get_alphabet = cache_per_worker(spark, Alphabet)

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for row_slice in parts(batch["text"], _PART_SIZE, _PART_ROWS):
                vectors, has_letter = compute_text_profiles(
                    batch["text"][row_slice], get_alphabet(), dimensions
                )
                for lang, vector in zip(
                    batch["lang"][row_slice].filter(has_letter).to_pylist(),
                    vectors[has_letter],
                ):
                    sums[lang] += np.rint(vector * _STEPS).astype(np.int64)
        if sums:
            yield pa.record_batch({"lang": list(sums), "bundle": list(sums.values())})

    totals = (
        sample.select("lang", string_or_empty("text").alias("text"))
        .mapInArrow(sum_profiles, "lang string, bundle array<bigint>")
        .select("lang", posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    prototypes = _normalise_rows(
        totals["value"].to_numpy().reshape(-1, dimensions).astype(float)
    )
    return LanguageModel(
        tuple(totals["lang"][::dimensions].to_pylist()) if len(totals) else (),
        prototypes,
    )


def compute_text_profiles(
    texts: pa.Array, alphabet: Alphabet, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit-length profile of each text and a mask of the texts that contain a letter.

    Trigrams are weighted by the square root of their frequency, so that one repeated word cannot dominate.
    """
    symbols, offsets = alphabet.spell(texts)
    rows, starts = ranges(offsets[:-1], offsets[1:] - (_NGRAM_SIZE - 1))
    symbols_uint64 = symbols.astype(np.uint64)
    encoded = pa.array(
        sum(
            symbols_uint64[starts + position] << (_CODE_POINT_BITS * position)
            for position in range(_NGRAM_SIZE)
        )
    ).dictionary_encode()
    trigrams = encoded.dictionary.to_numpy()
    counts = np.bincount(
        rows * len(trigrams) + encoded.indices.to_numpy(),
        minlength=len(texts) * len(trigrams),
    )
    weights = np.rint(np.sqrt(counts, dtype=np.float32)).reshape(
        len(texts), len(trigrams)
    )
    vectors = np.repeat(
        weights.sum(axis=1, dtype=float, keepdims=True), dimensions, axis=1
    )
    for start in range(0, len(trigrams), _GRAMS_AT_ONCE):
        block = slice(start, start + _GRAMS_AT_ONCE)
        vectors -= 2 * (
            weights[:, block]
            @ bind_trigrams(trigrams[block], dimensions).astype(np.float32)
        )
    return _normalise_rows(vectors), np.logical_or.reduceat(
        alphabet.is_letter[symbols], offsets[:-1]
    )


def bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the bit vectors of packed trigrams. A set bit represents -1, so multiplication becomes XOR."""
    packed_vectors = np.zeros((len(trigrams), dimensions // 64), "<u8")
    for position in range(_NGRAM_SIZE):
        letters, inverse = np.unique(
            (trigrams >> (_CODE_POINT_BITS * position)) % (1 << _CODE_POINT_BITS),
            return_inverse=True,
        )
        packed_vectors ^= np.roll(
            letter_vectors(letters, dimensions), position, axis=1
        )[inverse]
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Hash each letter's code point to pseudo-random bits in 64-bit words, avoiding a lookup table."""
    word_seeds = np.arange(1, dimensions // 64 + 1, dtype=np.uint64)
    return mix64(mix64(word_seeds) + letters[:, None])


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
