import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadloom.llm import queries
from loadloom.llm.language_id import (
    fit_language_model,
    letter_vectors,
    compute_text_profiles,
)
from loadloom.llm.letters import BLANK, Alphabet
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 20
    texts = [generate_text(rng, 40, lang) for lang in langs]
    return documents(
        spark, [*texts, None, "123", "no label"], lang=[*langs, "en", "digits", None]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(with_conflicting_columns(examples))


def test_profile_is_normalised_weighted_sum_of_trigram_vectors():
    def get_bipolar_vector(letter: str) -> np.ndarray:
        bits = letter_vectors(
            np.array([BLANK if letter == " " else ord(letter)], np.uint64), 256
        )
        return 1 - 2 * np.unpackbits(bits.view(np.uint8)).astype(int)

    normalised_text = " banana nana na ü "
    expected = np.zeros(256)
    for trigram, count in Counter(
        normalised_text[start : start + 3] for start in range(len(normalised_text) - 2)
    ).items():
        trigram_vector = np.prod(
            [
                np.roll(get_bipolar_vector(letter), 64 * position)
                for position, letter in enumerate(trigram)
            ],
            axis=0,
        )
        expected += round(count**0.5) * trigram_vector
    profiles, has_letter = compute_text_profiles(
        pa.array(["other", "Banana, nana--NA 7Ü", "..."]), Alphabet(), 256
    )
    assert profiles[1] == pytest.approx(expected / np.linalg.norm(expected))
    assert has_letter.tolist() == [True, True, False]


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 10
    predictions = model.predict(
        documents(
            spark, [generate_text(rng, 8, lang).upper() for lang in langs], lang=langs
        )
    ).collect()
    assert model.languages == ("de", "en", "hi", "ru")
    assert all(
        row.lang_pred == row.lang and 0.2 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 2_000, 'en')} {generate_text(rng, 100_000, 'ru')}"
    assert model.predict(documents(spark, [text])).first().lang_pred == "ru"


def test_handles_edge_case_texts(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=[None] * 2 * len(EDGE_CASE_TEXTS))
    )
    predictions_df = model.predict(docs_df)
    assert predictions_df.columns == [*docs_df.columns, "lang_pred"]
    rows = predictions_df.collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {(row.text, row.score) for row in rows if row.lang_pred == "und"} == {
        (text, 0) for text in EDGE_CASE_TEXTS[:4]
    }


def test_breaks_ties_alphabetically(spark):
    docs_df = documents(spark, ["same text"] * 2, lang=["b", "a"])
    assert [
        row.lang_pred for row in fit_language_model(docs_df).predict(docs_df).collect()
    ] == ["a", "a"]


def test_model_is_independent_of_partitioning(examples, model):
    assert np.array_equal(
        fit_language_model(examples.repartition(5)).prototypes, model.prototypes
    )


def test_handles_empty_input_and_predicts_undetermined_without_training_data(
    spark, model
):
    empty_df = documents(spark, [])
    assert model.predict(empty_df).count() == 0
    predictions_df = fit_language_model(empty_df).predict(documents(spark, ["text"]))
    assert index_by_id(predictions_df.select("doc_id", "lang_pred", "score")) == {
        0: ("und", 0)
    }


def test_held_out_accuracy(spark, medium_tables):
    ground_truth_df = queries.read_table(spark, medium_tables, "documents")
    rows = (
        queries.language_id(spark, medium_tables)
        .join(ground_truth_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    )
