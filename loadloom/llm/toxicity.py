"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderation confirms that some texts are toxic, but rarely that a text is clean. The classifier is therefore
trained on confirmed positives and the unlabelled corpus. Its loss on negatives is estimated as its loss on
the corpus minus the contribution of the positives, weighted by the class prior. An estimate below zero
indicates overfitting, in which case training takes a gradient ascent step on that estimate.

The model is linear in the densities of selected words and stems, each max-pooled over the text's passages.
A toxic passage therefore contributes the same regardless of how much clean text surrounds it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    try_divide,
)

from loadloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parts,
    offsets_to_row_indices,
    mark_run_starts,
)
from loadloom.llm.frames import (
    lot,
    string_or_empty,
    cache_per_worker,
    with_computed_columns,
)
from loadloom.llm.letters import BLANK, Alphabet
from loadloom.session import stage

# A word's features are its prefixes of these lengths, counting the trailing space.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 9)
_FEATURE_BITS = 24
_PASSAGE_WORDS = 200
# Scripts from this code point up are treated as having no spaces, so any character may start a word.
_UNSPACED_SCRIPTS_START = 0x2E80
# Odd multiplier for Fibonacci hashing: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PART_SIZE = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first three fields limit how much data is collected to the driver."""

    max_toxic: int = 4_000
    max_unlabelled: int = 16_000
    max_features: int = 512
    steps: int = 400
    learning_rate: float = 0.1
    # L2 regularisation strength. Each feature's penalty is this value divided by the fourth power of its z-score.
    decay: float = 0.01
    # Cost of a false negative (a missed toxic text) relative to a false positive.
    miss_cost: float = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: the selected feature IDs, their weights, and the bias (log-odds with no features present)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1 for the full ``text``, and ``predicted``, which is 1 if ``score`` >= 0.5, else 0.

        Null and empty texts get the lowest possible score. No shuffle is required.
        """
        get_vectorizer = cache_per_worker(
            docs.sparkSession, lambda: DensityVectorizer(self.features)
        )

        def score_batch(texts: pa.Array) -> list:
            rows, columns, values = get_vectorizer()(texts)
            return [
                _sigmoid(
                    self.bias
                    + np.bincount(rows, values * self.weights[columns], len(texts))
                )
            ]

        scored = with_computed_columns(
            docs, string_or_empty("text"), score_batch, "score double", _PART_SIZE
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def estimate_class_prior(labels: DataFrame) -> float:
    """Estimate the class prior from a random sample in which ``toxic`` is 1, 0, or null if unknown."""
    n_toxic, n_labelled = labels.agg(
        count_if(col("toxic") == 1), count("toxic")
    ).first()
    return (n_toxic + 0.5) / (n_labelled + 1)


def fit_toxicity_model(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on ``docs`` as unlabelled examples, and on those whose ``doc_id`` is in ``positives`` as toxic examples.

    ``prior`` is the fraction of toxic texts in ``docs``. Both sets are sampled by ID hash, up to the limits
    in ``training``. Rows are deduplicated by ID, and rows with a null ID are ignored. If there are no
    positives or no feature is selected, the model classifies every text as non-toxic.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1.")
    sample = stage(_sample_training_texts(docs, positives, training), "toxicity-sample")
    n_toxic, n_unlabelled = sample.agg(
        count_if("toxic"), count_if("unlabelled")
    ).first()
    features, z_scores = np.zeros((2, 0), int)
    if n_toxic:
        features, z_scores = _select_features(sample, n_toxic, n_unlabelled, training)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), float(np.log(prior)))
    get_vectorizer = cache_per_worker(
        docs.sparkSession, lambda: DensityVectorizer(features)
    )

    def vectorize_batch(texts: pa.Array) -> list:
        rows, columns, values = get_vectorizer()(texts)
        row_order = np.argsort(rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return [
            to_list_array(columns[row_order].astype(np.int32), offsets),
            to_list_array(values[row_order].astype(np.float32), offsets),
        ]

    examples = with_computed_columns(
        sample,
        col("text"),
        vectorize_batch,
        "columns array<int>, values array<float>",
        _PART_SIZE,
    )
    return ToxicityModel(
        features,
        *fit(
            examples.drop("text").toArrow().sort_by("doc_id"), z_scores, prior, training
        ),
    )


def fit(
    examples: pa.Table, z_scores: np.ndarray, prior: float, training: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk with Adam, and return the weights and the bias.

    Weights are clipped at zero, so no word can lower a text's score. The prior is increased by the sample's standard
    error, because underestimating it makes the model classify some unlabelled toxic texts as clean.
    """
    column_lists = examples["columns"].combine_chunks()
    rows = offsets_to_row_indices(column_lists.offsets.to_numpy())
    columns = column_lists.flatten().to_numpy().astype(int)
    values = examples["values"].combine_chunks().flatten().to_numpy()
    is_toxic = examples["toxic"].to_numpy()
    is_unlabelled = examples["unlabelled"].to_numpy()
    prior += (
        prior
        * (1 - prior)
        / np.sqrt(1 + min(is_toxic.sum(), prior * is_unlabelled.sum()))
    )
    n_features = len(z_scores)
    l2_penalties = training.decay / z_scores**4
    parameters = np.append(np.zeros(n_features), np.log(prior))
    first_moment, second_moment = np.zeros((2, n_features + 1))
    for step in range(1, training.steps + 1):
        margins = parameters[-1] + np.bincount(
            rows, values * parameters[columns], len(examples)
        )
        margin_gradients = compute_risk_gradients(
            margins, is_toxic, is_unlabelled, prior, training.miss_cost
        )
        weight_gradients = (
            np.bincount(columns, values * margin_gradients[rows], n_features)
            + l2_penalties * parameters[:-1]
        )
        gradient = np.append(weight_gradients, margin_gradients.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        parameters -= training.learning_rate * first_moment / (1 - 0.9**step) / scale
        parameters[:-1] = parameters[:-1].clip(0)
    return parameters[:-1], float(parameters[-1])


def compute_risk_gradients(
    margins: np.ndarray,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    miss_cost: float = 1,
) -> np.ndarray:
    """Return the gradient of the prior-corrected sigmoid-loss risk with respect to each margin.

    If the estimated risk on clean texts is below zero, return the negated gradient of that estimate instead.
    """
    scores = _sigmoid(margins)
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    sample_weights = (
        negative_weights - miss_cost * positive_weights
        if negative_weights @ scores >= 0
        else -negative_weights
    )
    return sample_weights * scores * (1 - scores)


class DensityVectorizer:
    """Converts texts to sparse vectors of feature densities, using the given features or all features by default."""

    def __init__(self, features: np.ndarray | None = None):
        self._alphabet = Alphabet()
        self._columns = None
        if features is not None:
            self._columns = np.zeros(
                1 << _FEATURE_BITS, np.min_scalar_type(len(features))
            )
            self._columns[features] = np.arange(1, len(features) + 1)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a COO matrix as (rows, columns, values). Values saturate at 1 at two occurrences plus one per 100 words."""
        symbols, offsets = self._alphabet.spell(texts)
        word_starts = 1 + np.flatnonzero(
            (symbols[1:] != BLANK)
            & ((symbols[:-1] == BLANK) | (symbols[1:] >= _UNSPACED_SCRIPTS_START))
        )
        word_offsets = np.searchsorted(word_starts, offsets)
        word_rows = offsets_to_row_indices(word_offsets)
        is_passage_start = (
            np.arange(len(word_starts)) - word_offsets[word_rows]
        ) % _PASSAGE_WORDS == 0
        passage_rows = word_rows[is_passage_start]
        occurrence_keys = []
        for passage_ids, columns in _extract_stem_features(
            symbols, word_starts, np.cumsum(is_passage_start) - 1
        ):
            if self._columns is not None:
                columns = self._columns[columns]
                selected = np.flatnonzero(columns)
                passage_ids = passage_ids[selected]
                columns = columns[selected].astype(np.int64) - 1
            occurrence_keys.append(columns << 32 | passage_ids)
        occurrence_keys, counts = np.unique(
            np.concatenate(occurrence_keys), return_counts=True
        )
        rows = passage_rows[occurrence_keys % (1 << 32)]
        columns = occurrence_keys >> 32
        group_starts = np.flatnonzero(mark_run_starts(rows, columns))
        n_words = np.minimum(np.diff(word_offsets), _PASSAGE_WORDS)[rows[group_starts]]
        return (
            rows[group_starts],
            columns[group_starts],
            np.minimum(
                np.maximum.reduceat(counts, group_starts) / (2 + n_words / 100), 1
            ),
        )


def _extract_stem_features(
    symbols: np.ndarray, word_starts: np.ndarray, passage_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, yield the passage IDs and feature IDs of the words that are long enough."""
    hashes = np.zeros(len(word_starts), np.uint64)
    for length in range(1, max(_STEM_LENGTHS) + 1):
        symbol = symbols[word_starts + (length - 1)]
        hashes = (hashes ^ (hashes >> 32) ^ symbol) * _HASH_MULTIPLIER
        if length in _STEM_LENGTHS:
            yield passage_ids, (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
        remaining = np.flatnonzero(symbol != BLANK)
        word_starts = word_starts[remaining]
        passage_ids = passage_ids[remaining]
        hashes = hashes[remaining]


def _sample_training_texts(
    docs: DataFrame, positives: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample the training texts and flag each as ``toxic``, ``unlabelled``, or both."""

    def sample_ids(ids: DataFrame, max_rows: int, is_toxic: bool) -> DataFrame:
        return (
            ids.distinct()
            .orderBy(lot("doc_id"), "doc_id")
            .limit(max_rows)
            .withColumn("toxic", lit(is_toxic))
        )

    ids = docs.select("doc_id").dropna()
    toxic_ids = ids.join(positives.select("doc_id"), "doc_id", "semi")
    sampled_ids = sample_ids(toxic_ids, training.max_toxic, True).union(
        sample_ids(ids, training.max_unlabelled, False)
    )
    texts = docs.select("doc_id", string_or_empty("text").alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    label_flags = [
        bool_or("toxic").alias("toxic"),
        bool_or(~col("toxic")).alias("unlabelled"),
    ]
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"), *label_flags)


def _select_features(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, training: TrainingConfig
) -> list[np.ndarray]:
    """Return the top feature IDs and their z-scores, which compare mean density in toxic versus unlabelled texts."""
    get_vectorizer = cache_per_worker(sample.sparkSession, DensityVectorizer)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch["text"], _PART_SIZE):
                rows, columns, values = get_vectorizer()(batch["text"][part])
                is_toxic, is_unlabelled = (
                    np.array(batch[name][part]) for name in ("toxic", "unlabelled")
                )
                terms = (
                    values * (is_toxic / n_toxic - is_unlabelled / n_unlabelled)[rows]
                )
                features, inverse = np.unique(columns, return_inverse=True)
                sums = [
                    np.bincount(inverse, terms**power).astype(float) for power in (1, 2)
                ]
                yield pa.record_batch(
                    [features, *sums], ["feature", "excess", "variance"]
                )

    z_score = F.round(try_divide(F.sum("excess"), sqrt(F.sum("variance"))), 6)
    sums = sample.mapInArrow(
        compute_partial_sums, "feature bigint, excess double, variance double"
    )
    features = (
        sums.groupBy("feature").agg(z_score.alias("evidence")).filter("evidence > 1")
    )
    top_features = (
        features.orderBy(desc("evidence"), "feature")
        .limit(training.max_features)
        .toArrow()
    )
    return [column.to_numpy() for column in top_features.columns]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
