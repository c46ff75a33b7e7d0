import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from loadloom.llm import queries
from loadloom.llm.toxicity import (
    TrainingConfig,
    fit_toxicity_model,
    compute_risk_gradients,
    estimate_class_prior,
)
from loadloom.session import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    add_toxic_words,
    generate_text,
    with_conflicting_columns,
)


def generate_corpus(seed: int, size: int) -> list[str]:
    """Generate a synthetic corpus in which every fifth text is toxic."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(5, 200)) for _ in range(size)]
    return [
        text if i % 5 else add_toxic_words(rng, text) for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Model trained with only a third of the toxic texts labelled, on data with edge cases and duplicate IDs."""
    docs = documents(spark, generate_corpus(1, 600) + EDGE_CASE_TEXTS).union(
        documents(spark, [None, "no id"], ids=[1, None])
    )
    positives_df = create_local_df(
        spark, [(None,), (0,), (10**9,), *zip(range(0, 600, 15))], "doc_id bigint"
    )
    return fit_toxicity_model(
        with_conflicting_columns(docs),
        positives_df,
        prior=0.2,
        training=TrainingConfig(max_unlabelled=500),
    )


def test_classifies_unseen_texts(spark, model):
    rows = model.predict(documents(spark, generate_corpus(2, 300))).collect()
    assert np.mean([row.predicted == (row.doc_id % 5 == 0) for row in rows]) > 0.98


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    text = generate_text(rng, 200_000)
    toxic_suffix = add_toxic_words(rng, generate_text(rng, 150))
    predictions_df = model.predict(
        documents(spark, [text, f"{text} {toxic_suffix}"])
    ).select("doc_id", "predicted")
    assert index_by_id(predictions_df) == {0: (0,), 1: (1,)}


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=[None] * 2 * len(EDGE_CASE_TEXTS))
    )
    scored_df = model.predict(docs)
    assert scored_df.columns == [*docs.columns, "predicted"]
    assert [(0 <= row.score < 0.5, row.predicted) for row in scored_df.collect()] == [
        (True, 0)
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert model.predict(documents(spark, [])).count() == 0


@pytest.mark.parametrize("toxic_margin, is_overfitted", [(-1.0, False), (6.0, True)])
def test_non_negative_risk_gradients_match_finite_differences(
    toxic_margin, is_overfitted
):
    is_toxic, prior = np.arange(8) < 3, 0.3
    margins = np.where(is_toxic, toxic_margin, -2.0) + np.linspace(0, 0.5, 8)

    def objective(margins: np.ndarray) -> float:
        scores = 1 / (1 + np.exp(-margins))
        negative_risk = scores[~is_toxic].mean() - prior * scores[is_toxic].mean()
        assert (negative_risk < 0) == is_overfitted
        return (
            -negative_risk
            if is_overfitted
            else prior * (1 - scores[is_toxic]).mean() + negative_risk
        )

    numerical_gradients = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in np.eye(8) * 1e-6
    ]
    assert compute_risk_gradients(margins, is_toxic, ~is_toxic, prior) == pytest.approx(
        numerical_gradients, abs=1e-8
    )


@pytest.mark.parametrize(
    "texts, confirmed", [([], []), (["some text"], []), ([None, ""], [(0,)])]
)
def test_predicts_non_toxic_without_usable_positive_examples(spark, texts, confirmed):
    model = fit_toxicity_model(
        documents(spark, texts),
        create_local_df(spark, confirmed, "doc_id bigint"),
        prior=0.9,
    )
    assert model.predict(documents(spark, ["anything"])).first().predicted == 0


def test_class_prior_ignores_null_labels(spark):
    assert estimate_class_prior(
        create_local_df(spark, [(1,), (0,), (0,), (0,), (None,)], "toxic int")
    ) == pytest.approx(0.3)


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    labels_df = queries.read_table(spark, medium_tables, "labels")
    scores_df = queries.toxicity_scores(spark, medium_tables)
    labelled_df = scores_df.join(labels_df, "doc_id")
    held_out_rows = labelled_df.filter("held_out").collect()
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) < 0.03

    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    labelled_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    assert index_by_id(queries.toxicity_scores(spark, str(tmp_path))) == index_by_id(
        scores_df
    )
