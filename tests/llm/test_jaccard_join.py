import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm import queries
from loadloom.llm.arrays import mark_run_starts
from loadloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
)
from loadloom.llm.set_skipping import Family, probe_lists
from loadloom.session import BROADCAST_ROWS, stage
from tests.event_log import recorded_stages
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 15), min_size=1), min_size=1, max_size=6
)


def brute_force_jaccard_clusters(
    texts: dict, shingle_size: int, threshold: Fraction
) -> dict:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + bool(words))
        }

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    adjacency = {doc_id: [] for doc_id in texts}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and overlap >= threshold * (
            len(left_set) + len(right_set) - overlap
        ):
            adjacency[left_id].append(right_id)
            adjacency[right_id].append(left_id)
    return {
        doc_id: (len(shingle_sets[doc_id]), root, len(adjacency[doc_id]))
        for doc_id, root in find_connected_components(adjacency).items()
    }


@pytest.fixture(scope="module")
def texts() -> dict:
    """Build near-duplicates above and below the threshold, sliding windows, prefixes, a shared passage and edge cases."""
    rng = random.Random(1)
    originals = [
        generate_text(rng, num_words) for num_words in (12, 30, 60, 60, 150, 400)
    ]
    corpus = [
        apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 200))
        for text in originals
        for _ in range(25)
    ]
    numbered_words = [f"w{i}" for i in range(150)]
    corpus += [
        " ".join(numbered_words[start : start + 40]) for start in range(0, 100, 2)
    ]
    corpus += [" ".join(numbered_words[:length]) for length in range(1, 35)]
    corpus += [
        f"{originals[2]} {generate_text(rng, rng.randint(1, 12))}" for _ in range(120)
    ]
    corpus += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\x0b\nwords ",
        "two\u00a0words",
        "É",
        "é",
        *[originals[1]] * 40,
    ]
    return dict(zip(rng.sample(range(-50, 2**40), len(corpus)), corpus))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 6), st.integers(0, 8)),
        min_size=1,
        max_size=40,
    )
)
def test_probing_skips_only_pairs_outside_size_bounds(entries):
    entries.sort(key=lambda entry: (entry[0], entry[1], -entry[2]))
    tokens, sizes, max_match_sizes = np.array(entries).T
    actual = [
        pair
        for batch in probe_lists(mark_run_starts(tokens), sizes, max_match_sizes)
        for pair in zip(*batch)
    ]
    all_pairs = combinations(range(len(entries)), 2)
    is_candidate = (tokens[:, None] == tokens) & (sizes[:, None] <= max_match_sizes)
    assert actual == [
        (a, b) for a, b in all_pairs if is_candidate[a, b] and is_candidate[b, a]
    ]


@settings(deadline=None, database=None)
@given(SETS_STRATEGY, SETS_STRATEGY)
def test_family_overlaps_match_set_intersection_sizes(left, right):
    left_family, right_family = (
        Family.of([np.array(sorted(tokens)) for tokens in side])
        for side in (left, right)
    )
    assert left_family.overlaps(right_family).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_three_word_shingles_match_brute_force(spark, texts):
    docs_df = with_conflicting_columns(
        documents(spark, list(texts.values()), list(texts))
    )
    assert index_by_id(
        find_jaccard_components(docs_df, SimilarityConfig(3, 0.9))
    ) == brute_force_jaccard_clusters(texts, 3, Fraction(9, 10))


def test_five_word_shingles_match_brute_force_with_split_posting_lists_and_families(
    spark, texts, as_if_huge, with_settings
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    docs_df = documents(spark, list(texts.values()), list(texts))
    assert index_by_id(
        find_jaccard_components(docs_df)
    ) == brute_force_jaccard_clusters(texts, 5, Fraction(4, 5))


def test_result_is_exact_with_empty_sample(spark, texts):
    docs_df = documents(spark, list(texts.values()), list(texts))
    assert index_by_id(
        find_jaccard_components(docs_df, max_sample=0)
    ) == brute_force_jaccard_clusters(texts, 5, Fraction(4, 5))


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, ["a", "a", "A", "a", None, None, "b"], ids=[3, 3, 4, None, 5, 6, 7]
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [3, 5, 6, 7]


def test_long_posting_list_yields_all_pairs_in_small_batches():
    tokens = np.zeros(2_048, int)
    sizes = np.full(2_048, 5)
    batch_sizes = [
        len(left_indices)
        for left_indices, _ in probe_lists(mark_run_starts(tokens), sizes, sizes)
    ]
    assert sum(batch_sizes) == 2_048 * 2_047 // 2 and max(batch_sizes) < 50_000


def test_unmatched_texts_are_not_shuffled_when_broadcast_is_disabled(
    spark, with_settings
):
    with_settings({BROADCAST_ROWS.name: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    # Each text is one long random word, so compression cannot shrink it much.
    texts = [random.Random(seed).randbytes(10_000).hex() for seed in range(200)]
    docs_df = stage(documents(spark, [*texts, texts[0]], list(range(201))), "texts")
    with recorded_stages(spark) as stages:
        deduped_rows = drop_near_duplicates(docs_df).collect()
    assert {row.doc_id: row.text for row in deduped_rows} == dict(
        enumerate(texts)
    ) and len(deduped_rows) == len(texts)
    assert (
        sum(stage_metrics.shuffled_bytes for stage_metrics in stages)
        < sum(map(len, texts)) / 10
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_jaccard_components(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_query_matches_brute_force(spark, medium_tables):
    texts = dict(
        queries.read_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert index_by_id(
        queries.jaccard_join(spark, medium_tables)
    ) == brute_force_jaccard_clusters(texts, 3, Fraction(9, 10))
