"""Tests for token alignment against full-text encodings from tokenizers and SentencePiece. The small texts are synthetic."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import generate_edge_case_texts, documents
from tests.support import (
    get_query_plan,
    collect_records,
    sample_dir,
    session_settings,
    collect_sorted_tuples,
)
from treeferry.llm.perfect_hash import PerfectHash
from treeferry.llm.queries import ALIGNED_TOKENIZERS, token_alignments
from treeferry.llm.token_alignment import align_documents, count_links, parse_groups
from treeferry.llm.tokenizer_pair import TokenizerPair
from treeferry.llm.vocabulary import token_bytes, tokenizer_file


@pytest.fixture(scope="module")
def tokenizers(spark) -> TokenizerPair:
    return TokenizerPair(spark, *map(tokenizer_file, ALIGNED_TOKENIZERS))


def brute_force_alignment(rows: list[tuple]) -> tuple[list[tuple], Counter]:
    tokenizer_a = Tokenizer.from_file(tokenizer_file(ALIGNED_TOKENIZERS[0]))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=tokenizer_file(ALIGNED_TOKENIZERS[1])
    )
    alignments = []
    for doc_id, text in rows:
        ids_a, ids_b = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        bytes_a = [token_bytes(tokenizer_a.id_to_token(token_id)) for token_id in ids_a]
        bytes_b = [
            (
                bytes([int(piece[1:-1], 16)])
                if tokenizer_b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in zip(ids_b, map(tokenizer_b.id_to_piece, ids_b))
        ]
        if (
            not text
            or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode()
        ):
            ids_a = ids_b = bytes_a = bytes_b = []
        ends_a, ends_b = (
            list(accumulate(map(len, byte_strings)))
            for byte_strings in (bytes_a, bytes_b)
        )
        links = [
            (id_a, id_b)
            for id_a, start, end in zip(ids_a, [0, *ends_a], ends_a)
            for id_b in ids_b[
                bisect_right(ends_b, start) : bisect_left(ends_b, end) + 1
            ]
        ]
        shared_boundaries = sorted({0} | set(ends_a) & set(ends_b))
        groups = [
            "|".join(
                ",".join(
                    map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)])
                )
                for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))
            )
            for start, end in zip(shared_boundaries, shared_boundaries[1:])
        ]
        alignments.append(
            (
                (doc_id, len(ids_a), len(ids_b), len(groups), len(links)),
                links,
                ";".join(groups),
            )
        )
    counts = Counter(link for _, links, _ in alignments for link in links)
    max_count_by_id_b = {
        link[1]: count for link, count in reversed(counts.most_common())
    }
    return [
        (
            *stats,
            sum(counts[link] == max_count_by_id_b[link[1]] for link in links),
            sum(map(counts.get, links)),
            groups,
        )
        for stats, links, groups in alignments
    ], counts


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_hash_is_minimal_perfect_and_detects_unknown_keys(size):
    keys = np.random.default_rng(size).permutation(size) << 20
    perfect_hash = PerfectHash.build(keys)
    assert (
        sorted(perfect_hash.slots(keys)) == list(range(size))
        and (perfect_hash.slots(np.append(keys, 0) + 1) == -1).all()
    )
    assert (
        np.array_equal(PerfectHash.build(keys[::-1]).keys, perfect_hash.keys)
        and 64 * len(perfect_hash.bitmap) <= 4 * size + 128
    )


def test_both_lookup_strategies_match_brute_force_across_shards_and_tree_levels(
    spark, tokenizers
):
    rows = [
        *enumerate(
            [*generate_edge_case_texts(), "ab" * 5000, "a longer text, " * 80_000]
        )
    ]
    rows += [(4, "twice"), (4, "twice"), (None, "x")]
    docs_df, (expected, expected_counts) = documents(
        spark, rows
    ), brute_force_alignment(rows)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        counts = count_links(
            docs_df, tokenizers, pairs_per_shard=len(expected_counts) // 2
        )
    assert (
        counts.shards == 3
        and {(a, b): n for a, b, n, _ in collect_sorted_tuples(counts.entries())}
        == expected_counts
    )
    for limit in (0, 1 << 20):
        assert collect_sorted_tuples(
            align_documents(docs_df, tokenizers, counts, limit)
        ) == sorted(expected, key=repr)


def test_pairs_missing_from_reference_corpus_count_as_zero(spark, tokenizers):
    counts = count_links(documents(spark, [(1, "the the")]), tokenizers)
    aligned_df = align_documents(
        documents(spark, [(2, "the house"), (3, "")]), tokenizers, counts
    )
    text_row, empty_row = collect_records(
        aligned_df.withColumn("groups", parse_groups(F.col("groups"))).orderBy("doc_id")
    )
    assert (text_row["n_links"], text_row["n_best"], text_row["count_sum"]) == (
        2,
        1,
        2,
    ) and empty_row["groups"] == []
    ((id_a, id_b, _, _),) = collect_sorted_tuples(counts.entries())
    assert text_row["groups"][0] == {"a": [id_a], "b": [id_b]}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "a▁b c")]])
def test_handles_corpus_without_alignable_tokens(spark, tokenizers, rows):
    actual = collect_sorted_tuples(align_documents(documents(spark, rows), tokenizers))
    assert actual == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]


def test_sample_corpus_digests_match_brute_force_without_shuffling_texts(spark):
    records = pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet").to_pylist()
    alignments, _ = brute_force_alignment(
        [(row["doc_id"], row["text"]) for row in records]
    )
    expected = [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in alignments
    ]
    digests_df = token_alignments(spark, sample_dir("sf0.01"))
    assert collect_sorted_tuples(digests_df) == sorted(
        expected, key=repr
    ) and "Exchange" not in get_query_plan(digests_df)
