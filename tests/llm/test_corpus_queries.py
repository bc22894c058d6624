"""Test the built-in corpus queries on the smallest sample dataset against simple reference results."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import words_of
from tests.llm.test_dedup import brute_force_clusters
from tests.llm.test_scans import tokenize_license_text
from tests.support import collect_records, sample_dir, collect_sorted_tuples
from treeferry.llm import queries
from treeferry.llm.near_dedup import SimilarityConfig
from treeferry.llm.vocabulary import tokenizer_file


def read_column_mapping(table: str, *columns: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{sample_dir('sf0.001')}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in read_column_mapping("documents", "doc_id", "text").items()
    }


def test_token_digests(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.DOCUMENT_TOKENIZER))
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        for doc_id, ids in ids_by_doc.items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                queries.token_digests(spark, sample_dir("sf0.001")),
                "doc_id",
                "ids_sha256",
            )
        )
        == expected
    )


def test_perplexity_quality(spark, texts):
    keep_flags = dict(
        collect_sorted_tuples(
            queries.perplexity_quality(spark, sample_dir("sf0.001")), "doc_id", "kept"
        )
    )
    high_quality_ids = [
        doc_id
        for doc_id, quality in read_column_mapping(
            "labels", "doc_id", "quality"
        ).items()
        if quality == 1
    ]
    assert (
        keep_flags.keys() == texts.keys()
        and 0.9 <= np.mean(list(keep_flags.values())) < 0.95
        and all(map(keep_flags.get, high_quality_ids))
    )


def test_benchmark_leaks(spark, texts):
    passages = [
        " ".join(words_of(text))
        for text in read_column_mapping("benchmark", "item_id", "text").values()
    ]
    normalized_texts = {
        doc_id: " ".join(words_of(text)) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: any(passage in text for passage in passages)
        for doc_id, text in normalized_texts.items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                queries.benchmark_leaks(spark, sample_dir("sf0.001")),
                "doc_id",
                "contaminated",
            )
        )
        == expected
    )


def test_license_report(spark, texts):
    pattern = r"(?= (?:cc by|general public license|all rights reserved) )"
    expected = {
        doc_id: len(re.findall(pattern, f" {' '.join(tokenize_license_text(text))} "))
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                queries.license_report(spark, sample_dir("sf0.001")), "doc_id", "n_base"
            )
        )
        == expected
    )


def test_near_duplicates(spark, texts):
    actual = dict(
        collect_sorted_tuples(
            queries.near_duplicates(spark, sample_dir("sf0.001")), "doc_id", "class_id"
        )
    )
    assert actual == brute_force_clusters(list(texts.items()), SimilarityConfig())


def test_backoff_scores(spark, texts):
    text_counts = Counter(tuple(words_of(text)) for text in texts.values())
    rows = collect_records(queries.backoff_scores(spark, sample_dir("sf0.001")))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts) and all(
        row["log10_score"] < 0 for row in rows
    )
    assert not any(
        row["n_backoffs"]
        for row in rows
        if text_counts[tuple(words_of(texts[row["doc_id"]]))] > 1
    )


def test_page_texts(spark):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>|<br>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_column_mapping("pages", "page_id", "html").items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                queries.page_texts(spark, sample_dir("sf0.001")), "page_id", "text"
            )
        )
        == expected
    )
