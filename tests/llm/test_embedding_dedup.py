import math

import numpy as np
import pyarrow as pa
import pytest

from loadloom.llm import queries
from loadloom.llm.embedding_dedup import (
    cosine_upper_bounds,
    find_near_duplicate_vectors,
    quantise,
)
from loadloom.session import create_local_df
from tests.llm.made_up import (
    index_by_id,
    find_connected_components,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(rows: list, threshold: float = 0.98) -> dict:
    valid_rows = [
        (vec_id, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and 0 < math.hypot(*vector) < math.inf
    ]
    adjacency = {vec_id: [] for vec_id, _, _ in rows}
    for vec_id, unit_vector, group in valid_rows:
        candidates = [
            (other_id, other_vector)
            for other_id, other_vector, other_group in valid_rows
            if other_id != vec_id and other_group == group
        ]
        adjacency[vec_id] = [
            other_id
            for other_id, other_vector in candidates
            if unit_vector @ other_vector >= threshold
        ]
    return {
        vec_id: (len(adjacency[vec_id]), root, root == vec_id)
        for vec_id, root in find_connected_components(adjacency).items()
    }


@pytest.fixture(scope="module")
def rows() -> list:
    """Build clusters and pairs near the cosine threshold, a transitive chain, exact duplicates and invalid vectors."""
    rng = np.random.default_rng(1)
    clusters = np.repeat(rng.normal(size=(6, 32)), 25, axis=0) + rng.normal(
        scale=0.15, size=(150, 32)
    )
    labelled = [
        (vector.tolist(), int(rng.integers(2)))
        for vector in clusters * rng.uniform(0.01, 100, (150, 1))
    ]
    labelled += [
        ([math.cos(step / 6), math.sin(step / 6)], 0) for step in range(20)
    ] + [([1.0, 2.0, 3.0], 0)] * 60
    similar_pairs = np.repeat(rng.normal(size=(80, 32)), 2, axis=0) + rng.normal(
        scale=0.14, size=(160, 32)
    )
    labelled += [(vector.tolist(), 7) for vector in similar_pairs] + labelled[:10]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, 2.0, math.inf],
    ]
    labelled += [(vector, 0) for vector in invalid_vectors * 2] + [
        ([1.0, 2.0, 3.0], None)
    ] * 2
    labelled += [
        ([1e300, 2e300, 3e300], 0),
        ([1e-300, 2e-300, 3e-300], 0),
        ([1.0, 2.0, 3.0], 5),
    ]
    return [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)) - 9, labelled)
    ]


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1_536])
def test_cosine_upper_bounds_are_valid_and_tight(dimensions):
    vectors = np.random.default_rng(dimensions).standard_t(5, (200, dimensions))
    tile = pa.table(quantise(pa.array(vectors.tolist())), ["codes", "scale", "error"])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = cosine_upper_bounds(tile, tile) - unit_vectors @ unit_vectors.T
    assert slack.min() > 0 and slack.mean() < 0.05


def test_near_duplicates_match_brute_force(spark, rows):
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    assert index_by_id(find_near_duplicate_vectors(embeddings_df)) == brute_force_dedup(
        rows
    )


def test_near_duplicates_match_brute_force_across_many_tiles(spark, rows, as_if_huge):
    assert index_by_id(
        find_near_duplicate_vectors(create_local_df(spark, rows, EMBEDDINGS_SCHEMA))
    ) == brute_force_dedup(rows)


def test_handles_duplicate_and_null_ids_without_grouping(spark):
    rows = [(1, [1.0], 0), (1, [1.0], 0), (None, [1.0], 0), (2, [5.0], None)]
    result_df = find_near_duplicate_vectors(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA), within=None
    )
    assert index_by_id(result_df) == {1: (1, 1, True), 2: (1, 1, False)}


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            create_local_df(spark, [], EMBEDDINGS_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_brute_force(spark, small_tables):
    rows = queries.read_table(spark, small_tables, "embeddings").collect()
    assert index_by_id(
        queries.embedding_dedup(spark, small_tables)
    ) == brute_force_dedup(rows)
