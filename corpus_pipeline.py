"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages except the last filter rows and leave every column unchanged. Null texts are treated as empty and
empty input yields empty output. See each operator's docstring for how it handles ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeferry.llm.bpe import encode_documents
from treeferry.llm.decontamination import drop_contaminated
from treeferry.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from treeferry.llm.near_dedup import drop_near_duplicates
from treeferry.llm.queries import DOCUMENT_TOKENIZER, read_corpus_table, toxicity_model
from treeferry.llm.toxicity import drop_toxic
from treeferry.llm.vocabulary import Vocabulary, tokenizer_file
from treeferry.storage import new_folder_path, save


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the documents in ``docs`` labeled as toxic, then drop every document it flags."""
    return drop_toxic(
        docs, toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest ID."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_folder_path(spark, "digest-index"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, the token ``ids`` and their ``decoded`` text."""
    return encode_documents(
        docs, Vocabulary(spark, tokenizer_file(DOCUMENT_TOKENIZER)), round_trip=True
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table. Each stage writes Parquet to shared storage for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_folder_path(spark, "corpus", lasting=True)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
