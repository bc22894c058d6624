"""BPE encoding and decoding for documents of any length.

Short texts are encoded without a shuffle. Long texts are split into leaves regardless of token boundaries,
encoded in parallel and merged pairwise up a binary tree. Each merge re-encodes a window around the split point
and expands it until it matches the token IDs on both sides, so the result equals a single-pass encoding.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm.arrays import (
    to_list_array,
    get_list_offsets,
    slices,
    slice_text_batches,
)
from treeferry.llm.frames import (
    limit_arrow_batch_size,
    select_document_texts,
    shuffles_released,
)
from treeferry.llm.vocabulary import Codec, Vocabulary
from treeferry.storage import save

LEAF_CHARS = 1 << 15

# Keep slices small: token IDs and decoded text are several times the input size, and workers also hold the tokenizer.
_SLICE_BYTES = 1 << 20
_INITIAL_WINDOW_SIZE = 64
_MIN_MATCHING_TOKENS = 8
_TEXT_KEY_COLUMNS = ("doc_id", "digest", "copies")
_NODE_SCHEMA = "doc_id BIGINT, digest STRING, copies BIGINT, depth INT, position INT, text STRING, ids BINARY"

Batches = Iterator[pa.RecordBatch]


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _common_suffix_length(first: np.ndarray, second: np.ndarray) -> int:
    return _common_prefix_length(first[::-1], second[::-1])


def _find_safe_boundary(text: str, index: int, step: int) -> int:
    """Scan from ``index`` by ``step`` for a boundary that doesn't split a character from its combining marks."""
    index = min(max(index, 0), len(text))
    while 0 < index < len(text) and unicodedata.category(text[index]).startswith("M"):
        index += step
    return index


def merge_encodings(
    codec: Codec, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray
) -> np.ndarray:
    """Return the token IDs of ``left + right``, given the IDs of each side.

    BPE only merges adjacent tokens, so once the window shares a run of tokens with one side, tokens beyond
    that run can't change. In the worst case, the window expands to cover both texts entirely.
    """
    window_size = max(
        [_INITIAL_WINDOW_SIZE, *(2 * len(token) for token in codec.special_tokens)]
    )
    while True:
        tail, head = (
            left[_find_safe_boundary(left, len(left) - window_size, -1) :],
            right[: _find_safe_boundary(right, window_size, 1)],
        )
        tail_ids, head_ids, window_ids = (
            np.array(ids, np.int32)
            for ids in codec.encode_directly([tail, head, tail + head])
        )
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_suffix_length(head_ids, window_ids[prefix_len:])
        num_stale_left = len(tail_ids) - prefix_len
        num_stale_right = len(head_ids) - suffix_len
        left_matches = (
            len(tail) == len(left)
            or _common_suffix_length(left_ids, tail_ids)
            >= num_stale_left + _MIN_MATCHING_TOKENS
        )
        right_matches = (
            len(head) == len(right)
            or _common_prefix_length(right_ids, head_ids)
            >= num_stale_right + _MIN_MATCHING_TOKENS
        )
        if left_matches and right_matches:
            valid_left_ids = left_ids[: len(left_ids) - num_stale_left]
            return np.concatenate(
                [
                    valid_left_ids,
                    window_ids[prefix_len : len(window_ids) - suffix_len],
                    right_ids[num_stale_right:],
                ]
            )
        window_size *= 2


def _ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _encode_leaves(
    texts_df: DataFrame, vocabulary: Vocabulary, leaf_chars: int
) -> DataFrame:
    """Split each text into encoded leaves, tagged with the ``depth`` of its merge tree.

    Duplicate rows are encoded once and counted in ``copies``.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield batch.append_column(
                "ids", _ids_to_binary_array(*vocabulary.codec().encode(batch["text"]))
            )

    leaves = F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{leaf_chars}}}+\p{{M}}*+"), 0
    )
    return (
        texts_df.select(
            "doc_id", F.sha2("text", 256).alias("digest"), leaves.alias("leaves")
        )
        .selectExpr(
            "doc_id",
            "digest",
            "length(bin(size(leaves) - 1)) AS depth",
            "posexplode_outer(leaves) AS (position, text)",
        )
        .groupBy("doc_id", "digest", "depth", "position", "text")
        .agg(F.expr("count(*) AS copies"))
        .select(*_TEXT_KEY_COLUMNS, "depth", "position", "text")
        .mapInArrow(encode_batches, _NODE_SCHEMA)
    )


def _group_siblings(nodes_df: DataFrame) -> DataFrame:
    return nodes_df.groupBy(
        *_TEXT_KEY_COLUMNS, "depth", F.shiftright("position", 1).alias("position")
    ).agg(F.expr("sort_array(collect_list(struct(position, text, ids))) AS halves"))


def _merge_siblings(codec: Codec, siblings: list[dict]) -> np.ndarray:
    texts_and_ids = [
        value
        for node in siblings
        for value in (node["text"], np.frombuffer(node["ids"], np.int32))
    ]
    return (
        merge_encodings(codec, *texts_and_ids)
        if len(siblings) == 2
        else texts_and_ids[1]
    )


def _merge_tree_levels(
    long_texts_df: DataFrame, vocabulary: Vocabulary, leaf_chars: int
) -> DataFrame:
    """Merge leaves bottom-up until only the root's children remain for each text.

    Each text's leaves are unioned in at the level that matches its tree depth.
    """

    def merge_level(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                siblings = batch["halves"][i].as_py()
                ids = _merge_siblings(vocabulary.codec(), siblings)
                parent = batch.slice(i, 1).drop_columns("halves")
                parent = parent.append_column(
                    "text", pa.array(["".join(node["text"] for node in siblings)])
                )
                yield parent.append_column(
                    "ids", _ids_to_binary_array(ids, np.array([0, len(ids)]))
                )

    with shuffles_released(long_texts_df.sparkSession):
        leaves_df = save(_encode_leaves(long_texts_df, vocabulary, leaf_chars))
    max_depth = leaves_df.agg(F.max("depth")).first()[0] or 1
    nodes_df = leaves_df.where(F.col("depth") == max_depth)
    for depth in range(max_depth - 1, 0, -1):
        nodes_df = (
            _group_siblings(nodes_df)
            .mapInArrow(merge_level, _NODE_SCHEMA)
            .union(leaves_df.where(F.col("depth") == depth))
        )
    return _group_siblings(nodes_df)


def _make_batch_builder(
    vocabulary: Vocabulary, packed: bool, round_trip: bool
) -> Callable[..., pa.RecordBatch]:
    def build_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        columns = {"doc_id": doc_ids, "n_tokens": np.diff(offsets)}
        columns["ids"] = (
            _ids_to_binary_array(ids, offsets)
            if packed
            else to_list_array(ids, offsets)
        )
        if round_trip:
            columns["decoded"] = vocabulary.codec().decode(to_list_array(ids, offsets))
        return pa.record_batch(columns)

    return build_batch


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = LEAF_CHARS,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for each input row, including duplicates and null document IDs.

    Special tokens in the text are recognized, but none are added. Null or empty text produces no tokens.
    ``packed`` returns ``ids`` as a binary of little-endian 32-bit integers (the training shard format)
    instead of an array. ``round_trip`` adds a ``decoded`` text column in the same pass. ``leaf_chars``
    only affects how the work is split, not the result. An empty input returns no rows.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    limit_arrow_batch_size(docs_df.sparkSession)
    build_batch = _make_batch_builder(vocabulary, packed, round_trip)

    def encode_short_texts(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield build_batch(
                batch["doc_id"], *vocabulary.codec().encode(batch["text"])
            )

    def merge_roots(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = _merge_siblings(vocabulary.codec(), batch["halves"][i].as_py())
                root = build_batch(
                    batch["doc_id"].slice(i, 1), ids, np.array([0, len(ids)])
                )
                yield from [root] * batch["copies"][i].as_py()

    schema = (
        f"doc_id BIGINT, n_tokens BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}"
    )
    schema += ", decoded STRING" if round_trip else ""
    texts_df = select_document_texts(docs_df)
    is_long = F.length("text") > leaf_chars
    roots_df = _merge_tree_levels(
        texts_df.where(is_long), vocabulary, leaf_chars
    ).select("doc_id", "copies", "halves")
    return (
        texts_df.where(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .union(roots_df.mapInArrow(merge_roots, schema))
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` array and return ``doc_id`` and ``text``.

    Null arrays are treated as empty, and unknown token IDs are skipped.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for batch_slice in slices(
                batch, 4 * np.diff(get_list_offsets(batch["ids"]))
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch_slice["doc_id"],
                        "text": vocabulary.codec().decode(batch_slice["ids"]),
                    }
                )

    limit_arrow_batch_size(encoded_df.sparkSession)
    ids_df = encoded_df.selectExpr("CAST(doc_id AS BIGINT)", "CAST(ids AS ARRAY<INT>)")
    return ids_df.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")
