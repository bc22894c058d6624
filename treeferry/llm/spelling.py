"""Group rare spelling variants under the frequent words at edit distance 1 from them.

Words are indexed in a trie keyed by their letter counts per letter group. Spark traverses the top of the trie
with joins, descending further wherever a subtree is too large for one task. Each task then indexes a set of
subtrees, searches them depth first for the probe words routed to them, and verifies the candidates at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm.arrays import release_memory
from treeferry.llm.count_trie import (
    FIRST_GROUP_CODE_POINT,
    CountTrie,
    CodePointWords,
    compute_char_profiles,
)
from treeferry.llm.frames import (
    limit_arrow_batch_size,
    select_document_texts,
    save_with_metrics,
    shuffles_released,
)
from treeferry.storage import (
    SizedDataFrame,
    checkpoint_subsets,
    save,
    get_shuffle_partitions,
)

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTER_CLASSES = 1024
_LEVELS_PER_JOIN = 2
_MIN_SUBTREE_WORDS = 1000
_PROBES_PER_INDEXED_WORD = 4

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TrieConfig:
    """The number of letter ``groups`` (the trie depth) and the maximum number of words in a task's subtree.

    Both affect only how the work is partitioned, not the result.
    """

    groups: int = 16
    subtree_words: int = 25_000

    def __post_init__(self):
        if not 1 <= self.groups <= 64 or self.subtree_words < 1:
            raise ValueError("groups must be from 1 to 64, and subtree_words positive")


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Null or empty texts produce no rows, duplicate rows are not removed, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}"), 0
    )
    # lower() is much faster than translate(), and equivalent when A-Z are the only characters it would change.
    lowercase_expr = f"""CASE WHEN octet_length(run) = length(run) THEN lower(run)
                       WHEN run RLIKE '[A-Z]' THEN translate(run, '{_UPPERCASE_LETTERS}', '{_UPPERCASE_LETTERS.lower()}')
                       ELSE run END"""
    return (
        select_document_texts(docs)
        .select("doc_id", F.explode(matches).alias("run"))
        .selectExpr("doc_id", f"{lowercase_expr} word")
    )


def _assign_letter_groups(words: DataFrame, groups: int) -> np.ndarray:
    """Map each code point class to a group, greedily assigning the most frequent to the least loaded group."""

    def count_letters(batches: Batches) -> Batches:
        totals = np.zeros(_LETTER_CLASSES, np.int64)
        for batch in batches:
            totals += np.bincount(
                CodePointWords.of(batch["word"]).letters % _LETTER_CLASSES,
                minlength=_LETTER_CLASSES,
            )
        yield pa.record_batch(
            {"letter": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    counts = (
        words.select("word")
        .mapInArrow(count_letters, "letter BIGINT, n BIGINT")
        .groupBy("letter")
        .sum("n")
        .collect()
    )
    letter_to_group = np.zeros(_LETTER_CLASSES, np.int64)
    loads = np.zeros(groups)
    for letter, total in sorted(counts, key=lambda row: (-row[1], row[0])):
        letter_to_group[letter] = loads.argmin()
        loads[letter_to_group[letter]] += total
    return letter_to_group


def _expand_searches(searches: DataFrame, level: int) -> DataFrame:
    """Advance each search to the child nodes within its edit budget.

    ``spent`` is 1 after decrementing one group's letter count, and 2 after also incrementing a later group's.
    """
    letter_count = F.length("profile") - F.length(
        F.replace("profile", F.lit(chr(FIRST_GROUP_CODE_POINT + level)))
    )
    deltas_expr = "CASE WHEN spent = 0 AND own > 0 THEN array(0, -1) WHEN spent = 1 THEN array(0, 1) ELSE array(0) END"
    return (
        searches.withColumn("own", letter_count)
        .withColumn("change", F.explode(F.expr(deltas_expr)))
        .selectExpr(
            "word",
            "n",
            "profile",
            "xxhash64(node, own + change) AS node",
            "spent + abs(change) AS spent",
        )
    )


def _route_to_subtrees(profiles: DataFrame, shape: TrieConfig) -> DataFrame:
    """Return one row per word and subtree it must search.

    ``residents`` is the number of words indexed in the subtree, and ``visitors`` the number that probe it.
    """
    searches = profiles.selectExpr("*", "0L AS node", "0 AS spent")
    routed_dfs = []
    for start_level in range(0, shape.groups, _LEVELS_PER_JOIN):
        end_level = min(start_level + _LEVELS_PER_JOIN, shape.groups)
        searches = reduce(_expand_searches, range(start_level, end_level), searches)
        node_sizes = searches.groupBy("node").agg(
            F.expr("count_if(spent = 0) residents"), F.expr("count(*) visitors")
        )
        needs_split = (
            f"residents > {shape.subtree_words} AND {end_level < shape.groups}"
        )
        nodes = checkpoint_subsets(
            node_sizes.where("residents > 0"),
            as_table=True,
            all="true",
            crowded=needs_split,
        )
        joined = save(searches.join(nodes["all"].lookup_side(), "node"))
        routed_dfs.append(joined.where(f"NOT ({needs_split})"))
        if not nodes["crowded"].rows:
            break
        searches = joined.where(needs_split)
    return reduce(lambda acc, df: acc.union(df), routed_dfs)


def _split_skewed_subtrees(routed: DataFrame, shape: TrieConfig) -> DataFrame:
    """Salt skewed subtrees: split an oversized leaf into ``parts``, and a hot subtree's probes into ``lanes``."""
    with_bucket_counts = routed.selectExpr(
        "*",
        f"ceil(residents / {shape.subtree_words}) AS parts",
        f"ceil(visitors / {shape.subtree_words * _PROBES_PER_INDEXED_WORD}) AS lanes",
        "explode(if(spent = 0, array(false, true), array(true))) AS visits",
    )
    replicated = with_bucket_counts.selectExpr(
        "*", "explode(sequence(0L, if(visits, parts, lanes) - 1)) AS copy"
    )
    index_salt = "if(visits, copy, pmod(xxhash64(word), parts))"
    probe_salt = "if(visits, pmod(xxhash64(word), lanes), copy)"
    return replicated.selectExpr(
        "visits",
        f"xxhash64(node, {index_salt}, {probe_salt}) AS cell",
        "profile",
        "word",
        "n",
    )


def _search_tries(groups: int, batches: Batches) -> Batches:
    """Build tries from a partition's indexed words, which must come first, and stream its probes through them."""
    index_batches, trie = [], None
    for batch in batches:
        probes = batch.filter(batch["visits"])
        if trie is None:
            index_batches.append(batch.filter(pc.invert(batch["visits"])))
            if not len(probes):
                continue
            indexed_words = pa.concat_batches(index_batches)
            trie = CountTrie(indexed_words, groups)
        for probe_indices, match_indices in trie.near_words(probes):
            words = probes.select(["word", "n"]).take(probe_indices)
            neighbors = indexed_words.select(["word", "n"]).take(match_indices)
            yield pa.record_batch(
                [*words.columns, *neighbors.columns], ["word", "n", "near", "near_n"]
            )
    release_memory()


def find_one_edit_pairs(
    words: SizedDataFrame, shape: TrieConfig = TrieConfig()
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` must be materialized and hold distinct (``word``, ``n``) rows.
    """
    spark = words.frame.sparkSession
    limit_arrow_batch_size(spark)
    letter_to_group = _assign_letter_groups(words.frame, shape.groups)

    @F.arrow_udf("string")
    def compute_profile(batch: pa.Array) -> pa.Array:
        return compute_char_profiles(batch, letter_to_group)

    num_partitions = max(
        get_shuffle_partitions(spark), words.rows // shape.subtree_words
    )
    shape = replace(
        shape,
        subtree_words=min(
            shape.subtree_words, max(words.rows // num_partitions, _MIN_SUBTREE_WORDS)
        ),
    )
    profiles = save(
        words.frame.repartition(num_partitions, "word").select(
            "word", "n", compute_profile("word").alias("profile")
        )
    )
    partitioned = _split_skewed_subtrees(
        _route_to_subtrees(profiles, shape), shape
    ).repartition(num_partitions, "cell")
    return partitioned.sortWithinPartitions("visits", "cell", "profile").mapInArrow(
        partial(_search_tries, shape.groups),
        "word STRING, n BIGINT, near STRING, near_n BIGINT",
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Add the ``root`` of each word's ``form`` chain by pointer jumping, doubling the distance each iteration."""
    state = checkpoint_subsets(
        forms.withColumn("root", F.col("form")), as_table=True, all="true", moved="true"
    )
    while state["moved"].rows:
        ancestors = state["all"].select("word AS root", "root AS further").lookup_side()
        updated = state["all"].frame.join(ancestors, "root", "left")
        updated = updated.selectExpr(
            *forms.columns,
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS moved",
        )
        state = checkpoint_subsets(updated, as_table=True, all="true", moved="moved")
    return state["all"].frame.drop("moved")


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: float = 10,
    shape: TrieConfig = TrieConfig(),
) -> DataFrame:
    """Return one row per distinct ``word`` of at least ``min_length`` code points with count ``n`` >= ``min_count``.

    ``n_near`` counts the word's neighbors: qualifying words that differ by one inserted, deleted or substituted
    code point. ``form`` is the most frequent neighbor (ties go to the lexicographically smallest) if it is at least
    ``ratio`` times as frequent as the word; otherwise ``form`` and its count ``form_n`` are null. ``root`` is the
    end of the ``form`` chain, or the word itself if it has no form.

    Each row of ``occurrences`` counts once. Null words and other columns are ignored, there is no maximum word
    length, and empty input returns no rows.
    """
    if ratio <= 1:
        raise ValueError("the ratio must exceed 1, or forms could lead in a circle")
    word_counts = (
        occurrences.select("word")
        .where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.expr("count(*) n"))
    )
    with shuffles_released(occurrences.sparkSession):
        words = save_with_metrics(word_counts.where(F.col("n") >= min_count))
        pairs = save(find_one_edit_pairs(words, shape))
        symmetric_pairs = pairs.union(pairs.select("near", "near_n", "word", "n"))
        forms = _resolve_roots(
            symmetric_pairs.where(F.col("near_n") >= F.col("n") * ratio)
            .groupBy("word")
            .agg(F.expr("min(struct(-near_n AS rarity, near)) AS best"))
            .selectExpr("word", "best.near AS form", "-best.rarity AS form_n")
        )
    neighbor_flags = words.frame.selectExpr("word", "n", "0L AS near").union(
        symmetric_pairs.selectExpr("word", "n", "1L")
    )
    return (
        neighbor_flags.groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("near").alias("n_near"))
        .join(forms, "word", "left")
        .selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )
    )
