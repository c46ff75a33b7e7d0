import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loadloom.llm import queries
from loadloom.llm.piece_transducer import Transducer
from loadloom.llm.sentence_pieces import decode_pieces, encode_pieces, read_model
from loadloom.llm.tokenizing import tokenizer_file
from loadloom.session import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"abc abc▁-=.\n\t1é你\U0001f9a5",
    "    ",
    "the",
    "ing",
    "tion",
    "<s>",
    "<0x41>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


def load_published_proto() -> ModelProto:
    return ModelProto.FromString(Path(tokenizer_file(queries.PIECE_MODEL)).read_bytes())


def build_synthetic_model(path: Path, model_type: int) -> str:
    """Write a three-letter model that collapses spaces. The BPE variant has tied scores and unreachable pieces."""
    rng = random.Random(model_type)
    proto = load_published_proto()
    del proto.pieces[259:]
    multi_char_pieces = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("▁abc", repeat=length)
    ]
    for piece in [
        *"▁abc",
        *rng.sample(multi_char_pieces[:16], 10),
        *rng.sample(multi_char_pieces[16:], 120),
    ]:
        proto.pieces.add(
            piece=piece,
            score=(
                -rng.randint(1, 6)
                if model_type == TrainerSpec.BPE
                else -rng.uniform(1, 9)
            ),
        )
    proto.trainer_spec.model_type = model_type
    proto.normalizer_spec.remove_extra_whitespaces = True
    path.write_bytes(proto.SerializeToString())
    return str(path)


def both(model_path: str) -> tuple[Transducer, SentencePieceProcessor]:
    return Transducer(read_model(model_path)), SentencePieceProcessor(
        model_file=model_path
    )


@pytest.fixture(scope="module", params=["published", "made up"])
def bpe(request, tmp_path_factory):
    if request.param == "published":
        return both(tokenizer_file(queries.PIECE_MODEL))
    return both(
        build_synthetic_model(tmp_path_factory.mktemp("bpe") / "model", TrainerSpec.BPE)
    )


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    return both(
        build_synthetic_model(
            tmp_path_factory.mktemp("unigram") / "model", TrainerSpec.UNIGRAM
        )
    )


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_shortest_path_matches_reference_bpe_encoding(bpe, texts):
    transducer, reference = bpe
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert transducer.decode(ids) == transducer.normalise(pa.array(texts))


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_shortest_path_is_maximum_likelihood_unigram_segmentation(unigram, texts):
    transducer, reference = unigram
    for text, ids in zip(texts, transducer.encode(pa.array(texts)).to_pylist()):
        assert reference.decode(ids) == reference.decode(reference.encode(text))
        best_score = sum(map(reference.get_score, reference.encode(text)))
        assert sum(map(reference.get_score, ids)) == pytest.approx(best_score, rel=1e-5)


def test_edge_case_texts_round_trip(spark):
    model_path = tokenizer_file(queries.PIECE_MODEL)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), model_path
    )
    expected = zip(SentencePieceProcessor(model_file=model_path).encode(texts), texts)
    assert index_by_id(
        decode_pieces(encoded_df, model_path).select("doc_id", "ids", "text")
    ) == dict(enumerate(expected))
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_path), model_path
        ).count()
        == 0
    )


def test_literal_word_boundary_marker_fails_round_trip_check(spark):
    encoded_df = encode_pieces(
        documents(spark, ["a▁b", "a b"]),
        tokenizer_file(queries.PIECE_MODEL),
        verify=True,
    )
    assert index_by_id(encoded_df.select("doc_id", "round_trip")) == {
        0: (False,),
        1: (True,),
    }


def test_decodes_null_control_and_invalid_ids(spark):
    byte_ids = {value: 3 + value for value in (0x41, 0xFF)}
    rows = list(
        enumerate(
            [
                None,
                [1, byte_ids[0x41], 2],
                [byte_ids[0x41], None, -1, 10**6],
                [byte_ids[0xFF]],
            ]
        )
    )
    decoded_df = decode_pieces(
        create_local_df(spark, rows, "id int, ids array<int>"),
        tokenizer_file(queries.PIECE_MODEL),
    )
    assert [row.text for row in decoded_df.orderBy("id").collect()] == [
        "",
        "A",
        "A" + " ⁇ " * 3,
        "\ufffd",
    ]


def test_rejects_model_with_unsupported_character_map(tmp_path):
    proto = load_published_proto()
    proto.normalizer_spec.precompiled_charsmap = b"rules"
    (tmp_path / "model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="character map"):
        read_model(str(tmp_path / "model"))


def test_query_encodes_every_document(spark, small_tables):
    reference = SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_MODEL))
    docs = queries.read_table(spark, small_tables, "documents").collect()
    ids_by_doc = {doc.doc_id: reference.encode(doc.text) for doc in docs}
    expected = {
        doc_id: (token_ids, len(token_ids), True)
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert index_by_id(queries.sentence_pieces(spark, small_tables)) == expected
