"""Predefined corpus jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.llm.backoff import score_documents
from treeferry.llm.bpe import encode_documents
from treeferry.llm.byte_bpe import ByteVocabulary, encode_texts, read_ranks
from treeferry.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    decode_conversations,
)
from treeferry.llm.decontamination import flag_contaminated
from treeferry.llm.exact_dedup import DigestIndex
from treeferry.llm.kneser_ney import classify_quality
from treeferry.llm.licenses import scan_licenses
from treeferry.llm.main_text import extract_main_text
from treeferry.llm.near_dedup import near_duplicate_classes
from treeferry.llm.token_alignment import align_documents
from treeferry.llm.tokenizer_pair import TokenizerPair
from treeferry.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_from_labels,
)
from treeferry.llm.vocabulary import Vocabulary, tokenizer_file
from treeferry.storage import new_folder_path

DOCUMENT_TOKENIZER = "word_bpe_49k.json"
# Conversations must round-trip losslessly, including case and whitespace.
CHAT_TOKENIZER = "byte_bpe_50k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# DuckDB SQL equivalent of exact_duplicates, assuming unique document ids.
EXACT_DUPLICATES_SQL = r"""
    WITH digests AS (
        SELECT doc_id, length(coalesce(text, '')) AS chars,
               sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents)
    SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
           doc_id = first(doc_id) OVER copies AS kept, text_sha256
    FROM digests WINDOW copies AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the ids and the decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary(spark, tokenizer_file(DOCUMENT_TOKENIZER))
    return encode_documents(
        documents, vocabulary, packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations, decode them from their token ids and masks, and return digests of the result."""
    vocabulary = Vocabulary(turns.sparkSession, tokenizer_file(CHAT_TOKENIZER))
    return compute_conversation_digests(
        decode_conversations(format_conversations(turns, vocabulary), vocabulary)
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity against those labelled high quality, and keep the best 90% per language."""
    high_quality_labels = read_corpus_table(spark, data_dir, "labels").where(
        "quality = 1"
    )
    return classify_quality(
        read_corpus_table(spark, data_dir, "documents"), high_quality_labels
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the match positions."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions. The base columns cover only fixed-phrase matches."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(phrase_starts) AS BIGINT) AS n_base",
        "array_min(phrase_starts) AS first_word",
        "array_max(phrase_starts) AS last_word",
        "array_join(phrase_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate class."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on two thirds of the documents. Neither the texts nor the labels of the held-out third are used."""
    return train_from_labels(
        documents.where(~_is_held_out()), labels.where(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, flagging those held out for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents,
        toxicity_model(documents, read_corpus_table(spark, data_dir, "labels")),
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new digest index from the documents, and map each one to the copy retained by deduplication."""
    index = DigestIndex(spark, new_folder_path(spark, "digest-index", lasting=True))
    return index.add(read_corpus_table(spark, data_dir, "documents")).drop("text_key")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the trigram counts of the whole corpus."""
    return score_documents(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document, and report link frequency statistics and a digest of its alignment groups."""
    tokenizers = TokenizerPair(spark, *map(tokenizer_file, ALIGNED_TOKENIZERS))
    aligned = align_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizers
    )
    return aligned.selectExpr(
        "* EXCEPT (groups)", "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE, and report its token count and digests of the ids and decoded text."""
    vocabulary = ByteVocabulary(spark, read_ranks(tokenizer_file(MULTILINGUAL_RANKS)))
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
