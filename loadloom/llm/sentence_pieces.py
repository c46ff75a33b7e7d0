"""SentencePiece encoding and decoding of a corpus, using the transducer from ``piece_transducer``.

Rows are processed within their partition, so there is no shuffle. Executors do not need access to the model file.
"""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loadloom.llm.frames import string_or_empty, cache_per_worker, with_computed_columns
from loadloom.llm.piece_transducer import WORD_BOUNDARY_MARKER, PieceModel, Transducer

_PART_SIZE = 4 << 20


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Add ``ids``, the token IDs of the full ``text`` without BOS or EOS. Null and empty texts yield an empty array.

    With ``verify``, also decode the IDs and add ``round_trip``, which is true if the result equals the input.
    It is false only when normalisation changes the text, e.g. a literal word boundary marker (U+2581) becomes a space.
    """
    get_transducer = _make_transducer_getter(docs.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = get_transducer().encode(texts)
        return [ids, pc.equal(get_transducer().decode(ids), texts)] if verify else [ids]

    return with_computed_columns(
        docs,
        string_or_empty("text"),
        encode_batch,
        "ids array<int>" + ", round_trip boolean" * verify,
        _PART_SIZE,
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``. A null array decodes to an empty string.

    Control IDs are skipped, null and unknown IDs decode to the model's ``unk_surface``, and invalid
    UTF-8 bytes decode to the Unicode replacement character.
    """
    get_transducer = _make_transducer_getter(df.sparkSession, model_path)
    return with_computed_columns(
        df, col("ids"), lambda ids: [get_transducer().decode(ids)], "text string"
    )


def read_model(path: str) -> PieceModel:
    """Load a BPE or unigram model with byte fallback. Raise ``ValueError`` if it cannot be compiled faithfully."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    piece_types = ModelProto.SentencePiece
    unsupported = {
        "words or characters as pieces": trainer_spec.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "no byte fallback": not trainer_spec.byte_fallback,
        "a character map": normalizer_spec.precompiled_charsmap
        or proto.denormalizer_spec.precompiled_charsmap,
        "no leading word marks": trainer_spec.treat_whitespace_as_suffix
        or not normalizer_spec.escape_whitespaces,
        "user-defined or unused pieces": {piece.type for piece in proto.pieces}
        & {piece_types.USER_DEFINED, piece_types.UNUSED},
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"Cannot compile {path}: it has {', '.join(reasons)}.")

    surfaces = []
    pieces = {}
    byte_ids = [trainer_spec.unk_id] * 256
    for piece_id, piece in enumerate(proto.pieces):
        if piece.type == piece_types.NORMAL:
            text = piece.piece.replace(WORD_BOUNDARY_MARKER, " ")
            pieces[text] = piece_id, piece.score
            surfaces.append(text.encode())
        elif piece.type == piece_types.BYTE:
            byte = int(piece.piece.strip("<>"), 16)
            byte_ids[byte] = piece_id
            surfaces.append(bytes([byte]))
        else:
            surfaces.append(
                trainer_spec.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
    return PieceModel(
        surfaces,
        pieces,
        byte_ids,
        trainer_spec.unk_id,
        is_bpe=trainer_spec.model_type == TrainerSpec.BPE,
        marks_start=normalizer_spec.add_dummy_prefix,
        squeezes_spaces=normalizer_spec.remove_extra_whitespaces,
    )


def _make_transducer_getter(
    spark: SparkSession, model_path: str
) -> Callable[[], Transducer]:
    broadcast_fields = spark.sparkContext.broadcast(vars(read_model(model_path)))
    return cache_per_worker(
        spark, lambda: Transducer(PieceModel(**broadcast_fields.value))
    )
