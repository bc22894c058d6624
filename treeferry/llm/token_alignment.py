"""Align two tokenizations of the same texts by byte offset, to transfer logits or labels between models.

Token boundaries shared by tokenizers A and B split a text into *groups*. A *link* is an A token and a B token
whose byte ranges overlap. The first pass counts links per token id pair over the whole corpus. The second pass
realigns the documents and looks up their link counts, which avoids storing or shuffling tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeferry.llm.arrays import (
    to_list_array,
    get_list_offsets,
    lengths_to_offsets,
    release_memory,
)
from treeferry.llm.frames import (
    KEY_BROADCAST_THRESHOLD_BYTES,
    limit_arrow_batch_size,
    select_document_texts,
    save_with_metrics,
)
from treeferry.llm.pair_counts import (
    BYTES_PER_PAIR,
    PAIRS_PER_SHARD,
    PairCountTable,
    lookup_pair_counts,
    pack_pair_keys,
    sum_pair_counts,
)
from treeferry.llm.pieces import DictionaryEncodedTexts, PieceBlock, iter_piece_blocks
from treeferry.llm.tokenizer_pair import PairCodec, TokenizerPair
from treeferry.storage import SizedDataFrame, save

_BLOCK_BYTES = 12 << 20
_PIECES_PER_BATCH = 32_768
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SCORE_COLUMNS = ("n_best", "count_sum")

Batches = Iterator[pa.RecordBatch]


class _Alignment(NamedTuple):
    """Token ids for a batch of pieces. ``ends`` flags which tokens end at each link, in text order."""

    a: pa.ListArray
    b: pa.ListArray
    ends: np.ndarray
    link_offsets: np.ndarray

    @classmethod
    def of(cls, ids: pa.RecordBatch, codec: PairCodec) -> _Alignment:
        """Align token ids. Exactly one link lies between consecutive token boundaries from either side."""
        ends_a, ends_b = (
            lengths_to_offsets(codec.widths[side][ids[side].flatten().to_numpy()])
            for side in "ab"
        )
        end_flags = np.zeros(ends_a[-1], np.uint8)
        end_flags[ends_a[1:] - 1] = _A_ENDS
        end_flags[ends_b[1:] - 1] |= _B_ENDS
        return cls(
            ids["a"],
            ids["b"],
            end_flags[end_flags > 0],
            lengths_to_offsets(end_flags > 0)[ends_a[get_list_offsets(ids["a"])]],
        )

    def _sides(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each side's token ids and the number of tokens completed before each link and after the last."""
        for ids, end_flag in ((self.a, _A_ENDS), (self.b, _B_ENDS)):
            yield ids.flatten(), lengths_to_offsets(self.ends & end_flag > 0)

    def pairs(self) -> np.ndarray:
        return pack_pair_keys(
            *(
                ids.to_numpy()[token_offsets[:-1]]
                for ids, token_offsets in self._sides()
            )
        )

    def described(self) -> dict[str, pa.Array | np.ndarray]:
        """Return the size columns and serialized ``groups`` for each piece."""
        bounds = np.append(0, np.flatnonzero(self.ends == _BOTH_END) + 1)
        sides = (
            pc.binary_join(
                to_list_array(ids.cast(pa.string()), token_offsets[bounds]), ","
            )
            for ids, token_offsets in self._sides()
        )
        group_offsets = np.searchsorted(bounds, self.link_offsets)
        groups = pc.binary_join(
            to_list_array(pc.binary_join_element_wise(*sides, "|"), group_offsets), ";"
        )
        offsets = (
            get_list_offsets(self.a),
            get_list_offsets(self.b),
            group_offsets,
            self.link_offsets,
        )
        return {"groups": groups, **dict(zip(_SIZE_COLUMNS, map(np.diff, offsets)))}


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _clear_lossy_texts(
    texts: DictionaryEncodedTexts, is_lossy: np.ndarray
) -> DictionaryEncodedTexts:
    """Clear each text containing a piece that does not round-trip through both tokenizers."""
    lengths = np.diff(texts.offsets)
    is_lossless = _segment_sums(is_lossy[texts.codes], texts.offsets) == 0
    return DictionaryEncodedTexts(
        texts.rows,
        texts.codes[np.repeat(is_lossless, lengths)],
        lengths_to_offsets(lengths * is_lossless),
    )


def _iter_aligned_blocks(
    batches: Batches, codec: PairCodec
) -> Iterator[tuple[PieceBlock, list[_Alignment]]]:
    for block in iter_piece_blocks(batches, _BLOCK_BYTES, codec.splits_at_spaces):
        encoded = codec.encode(block.pieces)
        ids = pa.record_batch({side: encoded[side].combine_chunks() for side in "ab"})
        is_lossy = np.diff(get_list_offsets(ids["a"])) == 0
        chunks = (
            ids.slice(start, _PIECES_PER_BATCH)
            for start in range(0, max(len(ids), 1), _PIECES_PER_BATCH)
        )
        block.slices[:] = [
            _clear_lossy_texts(texts, is_lossy) for texts in block.slices
        ]
        yield block, [_Alignment.of(chunk, codec) for chunk in chunks]
    release_memory()


def _with_leading_space(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return select_document_texts(docs).withColumn(
        "text", F.expr("if(text = '', '', concat(' ', text))")
    )


def count_links(
    docs: DataFrame, tokenizers: TokenizerPair, pairs_per_shard: int = PAIRS_PER_SHARD
) -> PairCountTable:
    """Count links per token id pair across all texts, including duplicate rows."""

    def count_partition(batches: Batches) -> Batches:
        for block, alignments in _iter_aligned_blocks(batches, tokenizers.codec()):
            links_per_piece = np.concatenate(
                [np.diff(alignment.link_offsets) for alignment in alignments]
            )
            pairs = pa.array(
                np.concatenate([alignment.pairs() for alignment in alignments])
            ).dictionary_encode()
            counts = np.bincount(
                pairs.indices.to_numpy(),
                np.repeat(block.occurrences(), links_per_piece),
            ).astype(np.int64)
            yield pa.record_batch({"pair": pairs.dictionary, "links": counts}).filter(
                counts > 0
            )

    partial_counts = _with_leading_space(docs).mapInArrow(
        count_partition, "pair BIGINT, links BIGINT"
    )
    return sum_pair_counts(
        save_with_metrics(partial_counts.withColumn("origin", F.spark_partition_id())),
        pairs_per_shard,
    )


def _aggregate_per_document(block: PieceBlock, chunks: list[dict]) -> Batches:
    """Aggregate per-piece columns by document, summing integers and concatenating groups and lists."""
    pieces = pa.concat_batches([pa.record_batch(chunk) for chunk in chunks])
    for texts in block.slices:
        columns = {"doc_id": texts.rows["doc_id"]}
        for name, values in zip(pieces.column_names, pieces.take(texts.codes).columns):
            if pa.types.is_integer(values.type):
                columns[name] = _segment_sums(values.to_numpy(), texts.offsets)
            elif pa.types.is_list(values.type):
                columns[name] = to_list_array(
                    values.flatten(), get_list_offsets(values)[texts.offsets]
                )
            else:
                columns[name] = pc.binary_join(
                    to_list_array(values, texts.offsets), ";"
                )
        yield pa.record_batch(columns)


def _output_schema(*numeric_columns: str) -> str:
    return "doc_id BIGINT, groups STRING, " + ", ".join(
        f"{name} BIGINT" for name in numeric_columns
    )


def _score_with_broadcast(
    texts: DataFrame, tokenizers: TokenizerPair, table: PairCountTable
) -> DataFrame:
    shards = table.shards
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(table.frame.toArrow())

    def score_alignment(alignment: _Alignment) -> dict:
        counts, is_best = lookup_pair_counts(
            broadcast_counts.value, shards, alignment.pairs()
        )
        sums = (
            _segment_sums(values, alignment.link_offsets)
            for values in (is_best, counts)
        )
        return alignment.described() | dict(zip(_SCORE_COLUMNS, sums))

    def score_partition(batches: Batches) -> Batches:
        for block, alignments in _iter_aligned_blocks(batches, tokenizers.codec()):
            yield from _aggregate_per_document(
                block, [score_alignment(alignment) for alignment in alignments]
            )

    return texts.mapInArrow(
        score_partition, _output_schema(*_SIZE_COLUMNS, *_SCORE_COLUMNS)
    )


def _score_by_shard(
    texts: DataFrame, tokenizers: TokenizerPair, table: PairCountTable
) -> DataFrame:
    shards = table.shards

    def align_partition(batches: Batches) -> Batches:
        for block, alignments in _iter_aligned_blocks(batches, tokenizers.codec()):
            chunks = [
                alignment.described()
                | {"pairs": to_list_array(alignment.pairs(), alignment.link_offsets)}
                for alignment in alignments
            ]
            yield from _aggregate_per_document(block, chunks)

    def score_shard(links: pa.Table, shard: pa.Table) -> pa.Table:
        counts, is_best = lookup_pair_counts(shard, shards, links["pair"].to_numpy())
        link_scores = pa.table(
            {
                "row": links["row"],
                "n_best": is_best.astype(np.int64),
                "count_sum": counts,
            }
        )
        sums = link_scores.group_by("row", use_threads=False).aggregate(
            [(name, "sum") for name in _SCORE_COLUMNS]
        )
        return sums.rename_columns({f"{name}_sum": name for name in _SCORE_COLUMNS})

    aligned = texts.mapInArrow(
        align_partition, f"{_output_schema(*_SIZE_COLUMNS)}, pairs ARRAY<BIGINT>"
    )
    aligned = save(aligned.withColumn("row", F.monotonically_increasing_id()))
    num_links = aligned.agg(F.sum("n_links")).first()[0] or 0
    links = SizedDataFrame(
        aligned.selectExpr("row", "explode(pairs) AS pair"),
        num_links,
        num_links * BYTES_PER_PAIR,
    )
    partial_sums = table.meet(
        links, "row", score_shard, "row BIGINT, n_best BIGINT, count_sum BIGINT"
    )
    sums = partial_sums.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in _SCORE_COLUMNS)
    )
    return (
        aligned.drop("pairs").join(sums, "row", "left").fillna(0, list(_SCORE_COLUMNS))
    )


def align_documents(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: PairCountTable | None = None,
    max_broadcast_bytes: int = KEY_BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Align each text, prefixed with a space, and score its links using ``counts`` (computed from ``docs`` by default).

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, the number of links with
    the highest count for their B id, including ties (``n_best``), the sum of all link counts (``count_sum``), and
    ``groups`` serialized as ``a1,a2|b1;a3|b2,b3``. Special token strings are treated as plain text. A text that is
    null, empty or does not round-trip through both tokenizers gets zeros and no groups, and contributes to no
    count. Pairs missing from ``counts`` count as 0. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows.

    Counts that fit in ``max_broadcast_bytes`` are broadcast. Otherwise, links are shuffled to the count shards.
    """
    counts = counts or count_links(docs, tokenizers)
    score_fn = (
        _score_with_broadcast
        if counts.pairs * BYTES_PER_PAIR <= max_broadcast_bytes
        else _score_by_shard
    )
    return score_fn(_with_leading_space(docs), tokenizers, counts).select(
        "doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS, "groups"
    )


def parse_groups(groups: Column) -> Column:
    """Parse serialized groups into an array of structs with token id arrays ``a`` and ``b``."""

    def parse_ids(group: Column, side_index: int) -> Column:
        return F.split(F.substring_index(group, "|", side_index), ",").cast(
            "array<int>"
        )

    group_strings = F.array_remove(F.split(groups, ";"), "")
    return F.transform(
        group_strings,
        lambda group: F.struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, -1).alias("b")
        ),
    )
