"""Test byte-level BPE against tiktoken. The texts and small vocabularies are synthetic."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.llm.support import generate_edge_case_texts, documents
from tests.support import frame, get_query_plan, sample_dir, collect_sorted_tuples
from treeferry.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteVocabulary,
    count_words,
    decode_ids,
    encode_texts,
    read_ranks,
)
from treeferry.llm.merge_replay import MergeTable, apply_bpe_merges
from treeferry.llm.queries import MULTILINGUAL_RANKS, byte_token_digests
from treeferry.llm.vocabulary import tokenizer_file

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(tokenizer_file(MULTILINGUAL_RANKS))


def build_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("seed", range(30))
def test_merges_match_tiktoken_when_merge_creates_lower_rank_pair(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)}
    )
    rng.shuffle(tokens)
    ranks = BYTE_RANKS | {token: 300 + 2 * i for i, token in enumerate(tokens)}
    words = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(200)] + [
        "a" * 301,
        "ab" * 150,
    ]
    encoding = build_tiktoken_encoding(ranks, ".+")
    actual = apply_bpe_merges(pa.array(words), MergeTable.from_ranks(ranks))
    assert actual.to_pylist() == [encoding.encode_ordinary(word) for word in words]


@pytest.mark.parametrize(
    ("shared_words", "pattern"),
    [(0, SPLIT_PATTERN), (40, SPLIT_PATTERN), (10**5, r"\p{L}+ ?|\p{N}{1,3}|[^\p{L}]")],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, shared_words, pattern):
    rows = [
        *enumerate([*generate_edge_case_texts(), "z" * 50_001, "one more " * 300_000])
    ]
    rows += [(3, "twice"), (3, "twice"), (None, "x")]
    encoded_df = encode_texts(
        documents(spark, rows),
        ByteVocabulary(spark, ranks, pattern),
        True,
        shared_words,
    )
    expected_ids = build_tiktoken_encoding(ranks, pattern).encode_ordinary_batch(
        [text or "" for _, text in rows]
    )
    expected = [
        (doc_id, len(ids), ids, (text or "").encode())
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert collect_sorted_tuples(encoded_df) == sorted(expected, key=repr)


def test_counts_words_across_corpus_and_encodes_empty_input(spark, ranks):
    docs = documents(spark, [(1, "it's it, it"), (2, " it"), (3, None)])
    vocabulary = ByteVocabulary(spark, ranks)
    assert dict(collect_sorted_tuples(count_words(docs, vocabulary))) == {
        "it": 1,
        "'s": 1,
        " it": 3,
        ",": 1,
    }
    assert encode_texts(documents(spark, []), vocabulary).count() == 0
    assert collect_sorted_tuples(
        encode_texts(documents(spark, [(1, None)]), vocabulary)
    ) == [(1, 0, [])]


def test_decoding_skips_invalid_ids_and_allows_partial_utf8(spark):
    encoded_df = frame(
        spark,
        "ids ARRAY<INT>, decoded INT",
        [([104, None, -1, 999, 105], 0), (None, 0), ([0xC3], 0)],
    )
    assert collect_sorted_tuples(
        decode_ids(encoded_df, ByteVocabulary(spark, BYTE_RANKS)), "decoded"
    ) == [(b"",), (b"\xc3",), (b"hi",)]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        MergeTable.from_ranks({b"a": 0})


def test_sample_corpus_digests_match_tiktoken_without_shuffle(spark, ranks):
    encoding = build_tiktoken_encoding(ranks)
    expected = []
    for row in pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet").to_pylist():
        ids = encoding.encode_ordinary(row["text"] or "")
        payloads = ",".join(map(str, ids)).encode(), encoding.decode_bytes(ids)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    digests_df = byte_token_digests(spark, sample_dir("sf0.01"))
    assert collect_sorted_tuples(digests_df) == sorted(
        expected, key=repr
    ) and "Exchange" not in get_query_plan(digests_df)
