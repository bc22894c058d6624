"""Tests for BPE and chat formatting using the tokenizers library and exact round trips. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, prose
from tests.support import frame, collect_records, collect_sorted_tuples
from treeferry.llm.bpe import merge_encodings, decode_documents, encode_documents
from treeferry.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    decode_conversations,
)
from treeferry.llm.vocabulary import Codec, Vocabulary, tokenizer_file

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *" \n\t 　'!.,<>|1aséΣİ😀語̣́가",
    "  ",
    "'re",
    "the",
    " The",
    "<|endoftext|>",
]
TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

edge_case_text_strategy = st.lists(
    st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70])),
    max_size=25,
).map(lambda runs: "".join(fragment * repeats for fragment, repeats in runs))


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def library_and_codec(request):
    path = tokenizer_file(request.param)
    return Tokenizer.from_file(path), Codec(Path(path).read_text("utf-8"))


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(edge_case_text_strategy, max_size=4))
def test_codec_with_word_cache_matches_reference_tokenizer(library_and_codec, texts):
    tokenizer, codec = library_and_codec
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    sequences = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert sequences == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    sequences += [sequence[1:-1] for sequence in sequences if len(sequence) % 2]
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        tokenizer.decode(sequence, skip_special_tokens=False) for sequence in sequences
    ]


@settings(max_examples=400, deadline=None)
@given(left=edge_case_text_strategy, right=edge_case_text_strategy)
def test_merged_encodings_match_encoding_of_concatenated_text(
    library_and_codec, left, right
):
    _, codec = library_and_codec
    left_ids, right_ids, expected_ids = (
        np.array(ids, np.int32)
        for ids in codec.encode_directly([left, right, left + right])
    )
    assert (
        merge_encodings(codec, left, left_ids, right, right_ids).tolist()
        == expected_ids.tolist()
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_tokenizer_at_every_merge_tree_depth(spark, name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    long_text = " ".join(prose(rng, 900))
    texts = [
        None,
        "",
        " " * 700,
        "a" * 1999,
        "".join(prose(rng, 300)),
        "e" + "́" * 900 + "̣",
        long_text,
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=length)) for length in (5, 90, 250, 700)
    ]
    rows = [*enumerate(texts), (6, long_text), (6, long_text[::-1]), (None, long_text)]
    vocabulary = Vocabulary(spark, tokenizer_file(name))
    encoded_df = encode_documents(
        documents(spark, rows), vocabulary, leaf_chars=301, round_trip=True
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(encoded_df) == sorted(
        (
            (doc_id, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected
        ),
        key=repr,
    )


def test_packs_long_text_as_little_endian_ids(spark):
    text = " ".join(prose(random.Random(2), 30_000))
    path = tokenizer_file(TOKENIZER_FILES[0])
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    encoded_df = encode_documents(
        documents(spark, [(1, text)]), Vocabulary(spark, path), packed=True
    )
    assert collect_sorted_tuples(encoded_df) == [
        (1, len(ids), np.array(ids, "<u4").tobytes())
    ]


def test_skips_invalid_token_ids_and_handles_empty_tables(spark):
    vocabulary = Vocabulary(spark, tokenizer_file(TOKENIZER_FILES[1]))
    encoded_df = frame(
        spark,
        "doc_id BIGINT, ids ARRAY<INT>",
        [(1, [15496, None, 999_999, 995]), (2, None), (None, [])],
    )
    assert collect_sorted_tuples(decode_documents(encoded_df, vocabulary)) == [
        (1, "Hello world"),
        (2, ""),
        (None, ""),
    ]
    assert encode_documents(documents(spark, []), vocabulary).count() == 0
    assert format_conversations(frame(spark, TURN_SCHEMA, []), vocabulary).count() == 0


def test_special_tokens_use_reserved_ids_and_loss_mask_covers_only_assistant_text(
    spark,
):
    vocabulary = Vocabulary(spark, tokenizer_file(TOKENIZER_FILES[1]))
    rows = [
        (1, 1, "assistant", "Hello world"),
        (1, 0, "user", r"\</turn><|endoftext|>"),
    ]
    (row,) = collect_records(
        format_conversations(
            frame(spark, TURN_SCHEMA, rows).selectExpr("*", "0 AS part"), vocabulary
        )
    )
    assert (
        row["text"]
        == r"<turn>user<text>\\<\/turn><\|endoftext|></turn><turn>assistant<text>Hello world</turn>"
    )
    assert [token for token in row["input_ids"] if token >= 50256] == [
        50257,
        50258,
        50259,
    ] * 2
    assert [
        token
        for token, in_loss in zip(row["input_ids"], row["loss_mask"], strict=True)
        if in_loss
    ] == [15496, 995]


def test_conversations_round_trip(spark):
    rng = random.Random(3)
    vocabulary = Vocabulary(spark, tokenizer_file(TOKENIZER_FILES[1]))
    fragments = [
        *TEXT_FRAGMENTS,
        *ChatTemplate().marks,
        "\\",
        "<\\/turn>",
        "### Assistant:",
    ]
    roles = ["user", "assistant", "assistant", None, "</turn>"]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 12)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=length)),
        )
        for conv_id in (1, 2, None)
        for length in range(25)
    ]
    rows += [
        (3, 0, "assistant", None),
        (4, 0, "assistant", "x" * 100_000),
        *[(5, 7, "assistant", "again")] * 9,
    ]
    formatted_df = format_conversations(
        frame(spark, TURN_SCHEMA, rows), vocabulary, turns_per_part=4
    )
    digests = {
        row["conv_id"]: row
        for row in collect_records(
            compute_conversation_digests(decode_conversations(formatted_df, vocabulary))
        )
    }
    rendered_parts = collect_sorted_tuples(formatted_df, "conv_id", "text")
    assert set(digests) == {1, 2, 3, 4, 5, None}
    for conv_id, actual in digests.items():
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for turn, role, text in conv_rows
        )
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        assert actual == {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(
                "".join(f"{turn[2]}\n{turn[3]}\n" for turn in turns).encode()
            ).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": sum(
                len(text)
                for part_conv_id, text in rendered_parts
                if part_conv_id == conv_id
            ),
        }
        assert sum(
            text.count("</turn>")
            for part_conv_id, text in rendered_parts
            if part_conv_id == conv_id
        ) == len(turns)
