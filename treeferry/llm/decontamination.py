"""Detect benchmark contamination in training text, tolerating word substitutions.

A spaced seed hashes the words at a mask's 1 positions and skips those at its 0 positions, so it still matches
when a skipped word is substituted. The benchmark and corpus are joined on these hashes. Each match is a candidate
alignment of an item with a document, which is then verified word by word. Everything runs as Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeferry.llm.frames import (
    with_join_hint,
    select_document_texts,
    join_documents,
    save_with_metrics,
    text_key,
    text_or_empty,
    join_findings,
    exclude_documents,
)

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_ALIGNMENTS_PER_ROW = 4096


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Case and punctuation are ignored. An item shorter than the window must align in full, with proportionally
    fewer mismatches. An item with fewer than ``min_words`` words must match exactly. Masks that could miss an
    overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("101111", "111011")

    def __post_init__(self):
        if (
            not 0 <= self.substitutions < self.window
            or not 0 < self.min_words <= self.window
        ):
            raise ValueError(
                "substitutions must be below the window, and min_words between 1 and the window"
            )
        for length in range(self.min_words, self.window + 1):
            for mismatch_positions in combinations(
                range(length), self.substitutions * length // self.window
            ):
                if not any(
                    self._hits(mask, length, mismatch_positions) for mask in self.masks
                ):
                    raise ValueError(
                        f"the masks miss {length} words with substitutions at {mismatch_positions}"
                    )

    @staticmethod
    def _hits(mask: str, length: int, mismatch_positions: tuple[int, ...]) -> bool:
        return any(
            all(
                start + offset not in mismatch_positions
                for offset in _get_mask_offsets(mask)
            )
            for start in range(length - len(mask) + 1)
        )


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _tokenize_text() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _generate_seeds(tokenized_df: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Generate one ``seed`` hash per mask and position (``place``) in ``words``.

    Outer explodes prevent Spark from tokenizing each text twice.
    """
    passthrough_cols = [name for name in tokenized_df.columns if name != "words"]
    position = F.col("place")
    hashes = [
        F.when(
            position + len(mask) <= F.size("words"),
            F.xxhash64(
                F.lit(int(mask, 2)),
                *(
                    F.get("words", position + offset)
                    for offset in _get_mask_offsets(mask)
                ),
            ),
        )
        for mask in masks
    ]
    exploded_df = tokenized_df.select(
        "*", F.posexplode_outer("words").alias("place", "word")
    )
    return exploded_df.select(
        *passthrough_cols, "place", F.explode_outer(F.array(*hashes)).alias("seed")
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per document span that overlaps a ``benchmark`` item (``item_id``, ``text``).

    Each alignment that satisfies the rule contributes its longest span, the earliest on a tie. Overlapping or
    adjacent spans of the same item are merged. The output has ``doc_id``, ``text_key``, ``item_id``, the span's
    ``first_word`` (zero-based) and ``n_words``, and ``item_share``, the largest fraction of the item's words matched
    in a single alignment. Duplicate rows on either side count once, null ids are treated like any other id, and
    texts without words never match.
    """
    items = save_with_metrics(
        benchmark.select("item_id", _tokenize_text())
        .where(F.size("words") > 0)
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    items_df = items.frame.select("item", F.size("words").alias("item_words"), "words")
    # A short item has a single seed covering all its words. Documents get such seeds for each short item length.
    short_lengths = (
        items_df.where(F.col("item_words") < rule.min_words)
        .select("item_words")
        .distinct()
        .collect()
    )
    exact_masks = tuple(sorted("1" * length for (length,) in short_lengths))
    seeds_df = _generate_seeds(
        items_df.where(F.col("item_words") >= rule.min_words), rule.masks
    )
    for mask in exact_masks:
        seeds_df = seeds_df.union(
            _generate_seeds(items_df.where(F.col("item_words") == len(mask)), (mask,))
        )
    item_seeds = save_with_metrics(
        seeds_df.withColumnRenamed("place", "item_place").where("seed IS NOT NULL")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_key").orderBy("item", "shift")
    )
    alignments = save_with_metrics(
        _generate_seeds(
            select_document_texts(docs).select("doc_id", text_key(), _tokenize_text()),
            rule.masks + exact_masks,
        )
        .join(with_join_hint(item_seeds), "seed")
        .selectExpr(
            "doc_id", "text_key", "item", "item_words", "place - item_place AS shift"
        )
        .distinct()
        .withColumn("lot", F.floor(row_number / _ALIGNMENTS_PER_ROW))
        .groupBy("doc_id", "text_key", "lot")
        .agg(F.expr("collect_list(struct(item, item_words, shift)) AS alignments"))
    )
    passages_df = (
        join_documents(select_document_texts(docs), alignments, "inner")
        .select("doc_id", "text_key", "alignments", _tokenize_text())
        .selectExpr("doc_id", "text_key", "words", "inline_outer(alignments)")
        .selectExpr(
            "doc_id",
            "text_key",
            "item",
            "shift",
            "slice(words, greatest(shift, 0) + 1, item_words + least(shift, 0)) AS passage",
        )
    )
    return _merge_overlapping_spans(
        _verify_alignments(passages_df.join(with_join_hint(items), "item"), rule)
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document and item.

    Repetitive text aligns with an item at every shift, but should be reported as a single overlap.
    """
    key_cols = ["doc_id", "text_key", "item_id"]
    window_spec = Window.partitionBy(*key_cols).orderBy("first_word")
    end = F.col("first_word") + F.col("n_words")
    max_previous_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("after_gap", F.col("first_word") > max_previous_end)
        .withColumn("place", F.count_if("after_gap").over(window_spec))
        .groupBy(*key_cols, "place")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max(end).alias("last"),
            F.max("item_share").alias("item_share"),
        )
        .selectExpr(
            *key_cols, "first_word", "last - first_word AS n_words", "item_share"
        )
    )


def _verify_alignments(candidates_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the alignments of a ``passage`` with an item's ``words`` that contain a long enough matching span.

    ``breaks`` lists the mismatch positions between two sentinels. A span with k substitutions lies
    between ``breaks[i]`` and ``breaks[i + k + 1]``.
    """
    min_length = f"least({rule.window}, size(words))"
    max_mismatches = (
        f"CAST({rule.substitutions} * {min_length} DIV {rule.window} AS INT)"
    )
    mismatch_positions = "filter(sequence(0, size(passage) - 1), i -> passage[i] <> words[i - least(shift, 0)])"
    span_length = (
        f"breaks[least(i + {max_mismatches} + 1, size(breaks) - 1)] - start - 1"
    )
    return (
        candidates_df.withColumn(
            "breaks",
            F.expr(f"concat(array(-1), {mismatch_positions}, array(size(passage)))"),
        )
        .withColumn(
            "best",
            F.expr(
                f"array_max(transform(breaks, (start, i) -> array({span_length}, -start)))"
            ),
        )
        .where(f"best[0] >= {min_length}")
        .selectExpr(
            "doc_id",
            "text_key",
            "item_id",
            "CAST(greatest(shift, 0) - best[1] + 1 AS BIGINT) AS first_word",
            "CAST(best[0] AS BIGINT) AS n_words",
            "(size(passage) - size(breaks) + 2) / size(words) AS item_share",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``overlaps`` and the maximum ``item_share`` for each input row.

    ``overlaps`` holds the item and span of each row from :func:`find_overlaps`, ordered by position in the text.
    If the benchmark is empty, no document is flagged.
    """
    overlaps_df = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("doc_id", "text_key")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(first_word, n_words, item_id))) AS overlaps"
            ),
            F.expr("max(item_share) AS item_share"),
        )
    )
    return join_findings(
        select_document_texts(docs).select("doc_id", text_key()), overlaps_df
    ).selectExpr(
        "doc_id",
        "item_share IS NOT NULL AS contaminated",
        "coalesce(`overlaps`, array()) AS `overlaps`",
        "coalesce(item_share, 0D) AS item_share",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of ``docs`` with no benchmark overlap, preserving all columns."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, rule))
