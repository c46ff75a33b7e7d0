import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadloom.llm import queries
from loadloom.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    assign_chunks_to_sequences,
    plan_sequences,
)
from loadloom.llm.tokenizing import tokenizer_file
from loadloom.session import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

HISTOGRAMS_STRATEGY = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=5)


def expected_token_ids(texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def get_sequence_lengths(chunks: list, capacity: int) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous and fit within ``capacity``."""
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    assert sorted(chunks_by_sequence) == list(range(len(chunks_by_sequence)))
    for sequence_chunks in chunks_by_sequence.values():
        *offsets, end = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and end <= capacity
    return [
        sum(chunk.length for chunk in sequence_chunks)
        for sequence_chunks in chunks_by_sequence.values()
    ]


@settings(deadline=None, database=None)
@given(HISTOGRAMS_STRATEGY, st.integers(0, 60))
def test_subset_sum_solution_is_optimal(histogram, capacity):
    subsets = product(*[range(count + 1) for count in histogram.values()])
    sums = (
        sum(length * count for length, count in zip(histogram, subset))
        for subset in subsets
    )
    solution = solve_subset_sum(histogram, capacity)
    assert solution <= Counter(histogram) and sum(solution.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(deadline=None, database=None)
@given(HISTOGRAMS_STRATEGY)
def test_plan_uses_each_chunk_exactly_once(histogram):
    used_counts = Counter()
    for pattern, repeats in plan_sequences(histogram, 30):
        assert sum(pattern.elements()) <= 30
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == histogram


def test_plan_for_billions_of_chunks_is_compact_with_minimal_padding():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 2_049)}
    plan = list(plan_sequences(histogram, 2_048))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(plan) < 10_000 and total_tokens > 0.999 * 2_048 * sum(
        repeats for _, repeats in plan
    )


def test_sequences_contain_each_token_exactly_once(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["one length is hot"] * 150,
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(200)),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, texts)),
        tokenizer_file(queries.WORD_TOKENIZER),
        64,
    )
    chunks = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    ids_by_sequence = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    reconstructed_ids = [[] for _ in texts]
    for chunk in chunks:
        assert chunk.start == len(reconstructed_ids[chunk.doc_id])
        assert (chunk.doc_id, chunk.offset) in zip(*sequences[chunk.sequence_id][-2:])
        reconstructed_ids[chunk.doc_id] += ids_by_sequence[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    assert reconstructed_ids == expected_token_ids(texts)
    assert all(
        ids_by_sequence[sequence_id][row.n_tokens :] == [7] * (64 - row.n_tokens)
        for sequence_id, row in sequences.items()
    )
    assert np.mean(get_sequence_lengths(chunks, 64)) > 0.99 * 64


def test_assignment_is_independent_of_partitioning_and_includes_duplicates(
    spark, with_settings
):
    rows = [(i % 40 or None, 0, 1 + i % 2 * (i % 7)) for i in range(200)]
    chunks_df = create_local_df(spark, rows, "doc_id bigint, start bigint, length int")
    baseline = assign_chunks_to_sequences(chunks_df, 16).collect()
    with_settings({"spark.sql.shuffle.partitions": 3})
    assert Counter(
        assign_chunks_to_sequences(chunks_df.repartition(4), 16).collect()
    ) == Counter(baseline)
    assert sum(get_sequence_lengths(baseline, 16)) == sum(
        length for _, _, length in rows
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack_documents(
            documents(spark, []), tokenizer_file(queries.WORD_TOKENIZER)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="between 1 and 4"):
        assign_chunks_to_sequences(
            create_local_df(
                spark, [(1, 0, 5)], "doc_id bigint, start bigint, length int"
            ),
            4,
        )


def test_query_returns_chunk_checksums(spark, small_tables):
    doc_ids, texts = zip(
        *queries.read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = dict(zip(doc_ids, expected_token_ids(texts)))
    chunks = queries.sequence_packing(spark, small_tables).collect()
    for chunk in chunks:
        token_ids = np.array(ids_by_doc[chunk.doc_id], "<u4")
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    sequence_lengths = get_sequence_lengths(chunks, 2_048)
    assert (
        sum(sequence_lengths) == total_tokens
        and len(sequence_lengths) <= total_tokens // 2_048 + 2
    )
