import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loadloom.llm import queries, queries_sql
from loadloom.llm.exact_dedup import find_exact_duplicates
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_conflicting_columns,
)


def brute_force_dedup(texts: list) -> dict:
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (ids[0], len(ids), doc_id == ids[0])
        for ids in ids_by_text.values()
        for doc_id in ids
    }


def test_distinguishes_texts_by_block_content_and_position(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["ab", "ba", "é", " "], k=rng.randint(0, 6)))
        for _ in range(1_500)
    ]
    texts += ["a hot text"] * 800
    assert index_by_id(
        find_exact_duplicates(documents(spark, texts).repartition(5), block_bytes=2)
    ) == brute_force_dedup(texts)


def test_handles_edge_case_texts(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text.replace(" ", "\r\n\x0b\x0c"),
        long_text[:-1] + "!",
        "a b",
        "a\u00a0b",
        " a b",
        " ",
    ]
    assert index_by_id(
        find_exact_duplicates(with_conflicting_columns(documents(spark, texts)), 32_768)
    ) == brute_force_dedup(texts)


def test_hash_collisions_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns).cast("bigint").bitwiseOR(-2)
    )
    texts = [f"{i % 40:04}" for i in range(100)]
    assert index_by_id(
        find_exact_duplicates(documents(spark, texts), block_bytes=3)
    ) == brute_force_dedup(texts)


def test_handles_duplicate_and_null_ids(spark):
    docs_df = documents(spark, ["a", "a", "b", "a", "a"], ids=[7, 7, 7, None, -2])
    assert index_by_id(find_exact_duplicates(docs_df)) == {
        -2: (-2, 2, True),
        7: (-2, 2, False),
    }


def test_handles_empty_input_and_rejects_invalid_block_size(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_exact_duplicates(documents(spark, []), block_bytes=0)


def test_query_matches_reference_sql(spark, small_tables):
    assert_same_rows(
        queries.exact_dedup(spark, small_tables),
        run_sql(queries_sql.EXACT_DEDUP_SQL, small_tables),
    )
