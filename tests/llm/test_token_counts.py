import json
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from loadloom.llm import queries, token_counts
from loadloom.llm.arrays import unpack_column
from loadloom.llm.token_counts import TokenLedger, count_tokens
from loadloom.llm.tokenizing import WordEncoder, tokenizer_file, tokenizer_version
from loadloom.llm.unit_cache import TOKEN_IDS, EncodingCache
from loadloom.session import create_local_df
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TOKENIZERS = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
FRAGMENTS = [
    *"aZs.,' \n\t\r\x0b\x1c1é\u0301\u00a0\u0085\u2003\u3000Σ你!",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)
COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)


@pytest.fixture(scope="module", params=TOKENIZERS)
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text("utf-8")
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def compute_expected_totals(rows) -> Counter:
    """Aggregate (source, lang, tokenizer, n_tokens) tuples from scratch into the expected ledger totals."""
    doc_counts, token_totals = Counter(), Counter()
    for *group, n_tokens in rows:
        doc_counts[tuple(group)] += 1
        token_totals[tuple(group)] += n_tokens
    return Counter(
        (*group, doc_counts[group], token_totals[group]) for group in doc_counts
    )


def collect_stored_totals(ledger: TokenLedger) -> Counter:
    return Counter(map(tuple, ledger.totals().collect()))


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    assert encoder.by_words
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_falls_back_to_full_text_for_context_dependent_tokenizer():
    tokenizer_config = json.loads(
        Path(tokenizer_file(queries.BYTE_TOKENIZER)).read_text("utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = WordEncoder(json.dumps(tokenizer_config))
    reference = Tokenizer.from_str(json.dumps(tokenizer_config))
    assert not encoder.by_words
    assert encoder.encode(pa.array(["one.\ntwo"])).to_pylist() == [
        reference.encode("one.\ntwo").ids
    ]


@pytest.mark.parametrize(
    "capacity, encoded", [(1_000, ["a", "b", "c"]), (0, ["a", "b", "b", "c"])]
)
def test_cache_encodes_each_unit_once_until_full(capacity, encoded):
    cache_misses = []

    def fake_encode(units: list[str]) -> pa.ListArray:
        cache_misses.extend(units)
        return pa.array([[ord(unit)] for unit in units], TOKEN_IDS)

    cache = EncodingCache(fake_encode, capacity)
    for text in ("abab", "bc"):
        data, offsets = unpack_column(pa.array([text]))
        assert cache.encode(data, offsets, data > 0).to_pylist() == [
            list(text.encode())
        ]
    assert cache_misses == encoded


def test_counts_tokens_in_edge_case_texts(spark, tmp_path):
    tokenizer_path = tokenizer_file(queries.BYTE_TOKENIZER)
    reference = Tokenizer.from_file(tokenizer_path)
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.apply(
        0, count_tokens(documents(spark, []), tokenizer_path)
    ) and not collect_stored_totals(ledger)
    docs_df = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, 5] * len(EDGE_CASE_TEXTS)
    )
    ledger.apply(1, count_tokens(with_conflicting_columns(docs_df), tokenizer_path))
    expected_counts = [
        len(reference.encode(text or "").ids) for text in EDGE_CASE_TEXTS * 2
    ]
    assert collect_stored_totals(ledger) == compute_expected_totals(
        (None, None, tokenizer_version(tokenizer_path), count)
        for count in expected_counts
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_counts, "_COMMITS_PER_BALANCE", 2)
    rng, ledger, expected_state = (
        random.Random(1),
        TokenLedger(spark, str(tmp_path / "a [ledger]")),
        {},
    )
    for batch_id in (3, 1, 20, -4):
        deleted_ids = rng.choices(range(30), k=8)
        upserts = {
            (rng.randrange(30), rng.choice("vw")): (
                rng.choice([*"ab", None]),
                rng.choice("xy"),
                rng.randrange(9),
            )
            for _ in range(25)
        }
        expected_state = {
            key: row for key, row in expected_state.items() if key[0] not in deleted_ids
        } | upserts
        rows = [
            (doc_id, source, lang, version, n_tokens)
            for (doc_id, version), (source, lang, n_tokens) in upserts.items()
        ]
        batch = create_local_df(spark, rows, COUNTS_SCHEMA), create_local_df(
            spark, list(zip(deleted_ids)), "doc_id bigint"
        )
        assert ledger.apply(batch_id, *batch) and not ledger.apply(3, *batch)
        assert collect_stored_totals(ledger) == compute_expected_totals(
            (source, lang, key[1], n_tokens)
            for key, (source, lang, n_tokens) in expected_state.items()
        )
    ledger.apply(99, deleted=spark.range(30).toDF("doc_id"))
    assert not collect_stored_totals(ledger)


def test_interrupted_batch_is_not_committed_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet
    ledger.apply(0, create_local_df(spark, [(1, "s", "en", "v", 10)], COUNTS_SCHEMA))
    update_df = create_local_df(spark, [(1, "s", "en", "v", 4)], COUNTS_SCHEMA)

    def fail_on_totals_write(writer: DataFrameWriter, path: str) -> None:
        if "/totals/" in path:
            raise InterruptedError
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_totals_write)
        ledger.apply(1, update_df)
    assert collect_stored_totals(ledger) == compute_expected_totals(
        [("s", "en", "v", 10)]
    )
    ledger.apply(1, update_df)
    ledger.apply(2, update_df)
    assert collect_stored_totals(ledger) == compute_expected_totals(
        [("s", "en", "v", 4)]
    )


def test_query_aggregates_full_corpus_for_both_tokenizers(spark, small_tables):
    docs = queries.read_table(spark, small_tables, "documents").collect()
    expected_counts = []
    for tokenizer_path in map(tokenizer_file, TOKENIZERS):
        reference, version = Tokenizer.from_file(tokenizer_path), tokenizer_version(
            tokenizer_path
        )
        expected_counts += [
            (doc.source, doc.lang, version, len(reference.encode(doc.text).ids))
            for doc in docs
        ]
    assert Counter(
        map(tuple, queries.token_totals(spark, small_tables).collect())
    ) == compute_expected_totals(expected_counts)
