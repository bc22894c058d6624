"""Format conversations as token ids with a loss mask, applying the chat template at the token level.

Roles and texts are encoded separately and the template's markers are inserted as reserved ids, so no
token spans a boundary and content cannot inject a marker. Control strings within content are also
escaped, which keeps the rendered text unambiguous too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from treeferry.llm.arrays import (
    to_list_array,
    get_list_offsets,
    lengths_to_offsets,
    slices,
    take_runs,
    slice_text_batches,
)
from treeferry.llm.frames import limit_arrow_batch_size, text_or_empty
from treeferry.llm.vocabulary import Codec, Vocabulary

_PART_KEY_COLUMNS = ["conv_id", "part", "piece"]
_PART_SCHEMA = "conv_id BIGINT, part BIGINT, piece BIGINT"
_DIGESTS_PER_BATCH = 4096
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``<turn>role<text>content</turn>``.

    The markers use the first three token ids after the vocabulary.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(set(self.marks)) < 3 or any(
            len(marker) < 2 or "\\" in marker for marker in self.marks
        ):
            raise ValueError(
                "marks must differ, have two characters or more, and hold no backslash"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end


def escape_control_strings(text: Column, control_strings: list[str]) -> Column:
    """Double each backslash, then insert a backslash after the first character of each control string."""
    escape_pattern = "|".join(
        rf"(?<=\Q{control[0]}\E)(?=\Q{control[1:]}\E)" for control in control_strings
    )
    return F.regexp_replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), escape_pattern, r"\\"
    )


def _unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"(?s)\\(.)", r"\1")


def _encode_turns(
    codec: Codec, turns: pa.StructArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids, loss mask and turn offsets for a sequence of turns."""
    role_ids, role_offsets = codec.encode(turns.field("role"))
    text_ids, text_offsets = codec.encode(turns.field("text"))
    offsets = role_offsets + text_offsets + 3 * np.arange(len(turns) + 1)
    turn_starts = offsets[:-1]
    turn_ends = offsets[1:] - 1
    text_starts = turn_starts + 1 + np.diff(role_offsets)

    def mask_between(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        deltas = np.zeros(offsets[-1], np.int8)
        deltas[starts + 1] += 1
        deltas[ends] -= 1
        return np.cumsum(deltas, dtype=np.int8) > 0

    ids = np.empty(offsets[-1], np.int32)
    ids[turn_starts], ids[text_starts], ids[turn_ends] = (
        codec.size,
        codec.size + 1,
        codec.size + 2,
    )
    ids[mask_between(turn_starts, text_starts)] = role_ids
    ids[mask_between(text_starts, turn_ends)] = text_ids
    is_trained = turns.field("trained").to_numpy(zero_copy_only=False)
    return ids, mask_between(text_starts[is_trained], turn_ends[is_trained]), offsets


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows into ``text``, ``input_ids`` and ``loss_mask``.

    The mask covers only the content of turns with a trained role. Each conversation produces one row per
    ``part``, a range of ``turns_per_part`` turn numbers, so very long conversations are spread across tasks.
    If duplicate turn numbers overflow a part, it continues in the next ``piece``.

    Every input row is a turn, including duplicates, ordered by turn (nulls last, in a null part), role and
    text. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation.
    Empty input returns no rows.
    """
    limit_arrow_batch_size(turns.sparkSession)
    control_strings = [*template.marks, *vocabulary.codec().special_tokens]
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    markers = [F.lit(marker) for marker in template.marks]

    def render_turn(turn: Column) -> Column:
        return F.concat(markers[0], turn["role"], markers[1], turn["text"], markers[2])

    def encode_partition(batches: Batches) -> Batches:
        for rows in slice_text_batches(batches):
            ids, mask, offsets = _encode_turns(
                vocabulary.codec(), rows["turns"].flatten()
            )
            offsets = offsets[get_list_offsets(rows["turns"])]
            encoded = rows.drop_columns("turns").append_column(
                "input_ids", to_list_array(ids, offsets)
            )
            yield encoded.append_column("loss_mask", to_list_array(mask, offsets))

    return (
        turns.select(
            F.col("conv_id").cast("long"),
            "turn",
            F.expr(
                f"(turn - pmod(turn, {turns_per_part})) DIV {turns_per_part} AS part"
            ),
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        )
        .select(
            "conv_id",
            "part",
            F.row_number().over(turn_window).alias("position"),
            escape_control_strings(F.col("role"), control_strings).alias("role"),
            escape_control_strings(F.col("text"), control_strings).alias("text"),
            F.col("role").isin(*template.trained_roles).alias("trained"),
        )
        .groupBy(
            "conv_id", "part", F.expr(f"(position - 1) DIV {turns_per_part} AS piece")
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, role, text, trained))) AS turns"
            )
        )
        .withColumn("text", F.array_join(F.transform("turns", render_turn), ""))
        .mapInArrow(
            encode_partition,
            f"{_PART_SCHEMA}, text STRING, input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>",
        )
    )


def _decode_conversation_batch(
    codec: Codec, template: ChatTemplate, rows: pa.RecordBatch
) -> pa.RecordBatch:
    ids = rows["input_ids"].flatten().to_numpy()
    offsets = get_list_offsets(rows["input_ids"])
    mask = rows["loss_mask"].flatten().to_numpy(zero_copy_only=False)

    def decode_spans(starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        bounds = np.column_stack([starts, stops]).ravel()
        return codec.decode(
            to_list_array(*take_runs(ids, bounds, np.arange(0, len(bounds), 2)))
        )

    turn_starts, text_starts, turn_ends = (
        np.flatnonzero(ids == codec.size + marker_index) for marker_index in range(3)
    )
    roles = decode_spans(turn_starts + 1, text_starts)
    texts = decode_spans(text_starts + 1, turn_ends)
    mask_edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    loss_texts = _unescape(decode_spans(mask_edges[::2], mask_edges[1::2]))
    turn_offsets = np.searchsorted(turn_starts, offsets)
    turn_chars = pc.add(pc.utf8_length(roles), pc.utf8_length(texts)).to_numpy() + len(
        "".join(template.marks)
    )
    turns = pa.StructArray.from_arrays(
        [_unescape(roles), _unescape(texts)], ["role", "text"]
    )
    return pa.record_batch(
        {
            **{name: rows[name] for name in _PART_KEY_COLUMNS},
            "turns": to_list_array(turns, turn_offsets),
            "loss_text": pc.binary_join(
                to_list_array(loss_texts, np.searchsorted(mask_edges[::2], offsets)), ""
            ),
            "formatted_chars": np.diff(lengths_to_offsets(turn_chars)[turn_offsets]),
        }
    )


def decode_conversations(
    formatted: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each row's ``turns``, ``loss_text`` and ``formatted_chars`` using only its token ids and loss mask.

    With a lossless tokenizer, such as a byte-level one, the decoded turns match the originals.
    """

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slices(
                batch, 4 * np.diff(get_list_offsets(batch["input_ids"]))
            ):
                yield _decode_conversation_batch(vocabulary.codec(), template, rows)

    schema = f"{_PART_SCHEMA}, turns ARRAY<STRUCT<role STRING, text STRING>>, loss_text STRING, formatted_chars BIGINT"
    return formatted.select(*_PART_KEY_COLUMNS, "input_ids", "loss_mask").mapInArrow(
        decode_partition, schema
    )


def compute_conversation_digests(decoded: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from the output of :func:`decode_conversations`.

    Hashing is sequential, so a single task streams a conversation's parts in order, one at a time.
    """

    def digest_partition(batches: Batches) -> Batches:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digest_rows = []
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in conv_parts:
                turns_hash.update(
                    "".join(
                        f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
                    ).encode()
                )
                loss_hash.update(part["loss_text"].encode())
                n_turns += len(part["turns"])
                loss_chars += len(part["loss_text"])
                formatted_chars += part["formatted_chars"]
            values = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            digest_rows.append(dict(zip(_DIGEST_SCHEMA.names, values, strict=True)))
            if len(digest_rows) == _DIGESTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(digest_rows, _DIGEST_SCHEMA)
                digest_rows = []
        yield pa.RecordBatch.from_pylist(digest_rows, _DIGEST_SCHEMA)

    sorted_parts = decoded.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part"), "piece"
    )
    return sorted_parts.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))
