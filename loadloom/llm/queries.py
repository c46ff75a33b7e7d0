"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from loadloom.llm.embedding_dedup import find_near_duplicate_vectors
from loadloom.llm.exact_dedup import collapse_whitespace, find_exact_duplicates
from loadloom.llm.frames import deduplicate_by_id, string_or_empty
from loadloom.llm.html_extraction import extract_main_text
from loadloom.llm.jaccard_join import SimilarityConfig, find_jaccard_components
from loadloom.llm.language_id import fit_language_model
from loadloom.llm.line_dedup import drop_boilerplate_lines
from loadloom.llm.packing import chunk_documents, assign_chunks_to_sequences
from loadloom.llm.sentence_pieces import encode_pieces
from loadloom.llm.token_counts import TokenLedger, count_tokens
from loadloom.llm.tokenizing import tokenizer_file
from loadloom.llm.toxicity import fit_toxicity_model, estimate_class_prior
from loadloom.session import create_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the texts and labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_toxicity_model(
        docs.filter(~is_held_out),
        labels.filter("toxic = 1"),
        estimate_class_prior(labels),
    )
    scored = model.predict(docs.select("doc_id", "text"))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at a Jaccard threshold of 0.9 on 3-word shingles."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(words=3, threshold=0.9),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold(4) == 2
    predictions = fit_language_model(docs.filter(~is_held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, returning each chunk's position and token ID checksum."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER)
    )
    return assign_chunks_to_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, tokenizer_file(PIECE_MODEL), verify=True)
    return encoded.select(
        "doc_id", "ids", size("ids").cast("bigint").alias("n_tokens"), "round_trip"
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the corpus's token counts to a new ledger, one batch for each of two tokenizers, and return the totals."""
    docs = read_table(spark, data_dir, "documents")
    ledger = TokenLedger(spark, create_scratch_dir(spark, "token-ledger"))
    for batch_id, tokenizer_name in enumerate((WORD_TOKENIZER, BYTE_TOKENIZER)):
        ledger.apply(batch_id, count_tokens(docs, tokenizer_file(tokenizer_name)))
    return ledger.totals()


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, with a hash of its normalised text."""
    docs = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
        "text",
    )
    digests = docs.select(
        "doc_id",
        sha2(collapse_whitespace(string_or_empty("text")), 256).alias("text_sha256"),
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across documents from the same ``source`` site."""
    cleaned = drop_boilerplate_lines(
        read_table(spark, data_dir, "documents"), col("source")
    )
    return cleaned.select(
        "doc_id",
        "source",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "lines_dropped",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine similarity threshold of 0.98 within its label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every HTML page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
