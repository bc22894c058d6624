"""Detect license notices with an exact set-containment join between text blocks and templates.

The join uses prefix filtering. Words are sorted by corpus frequency, rarest first, so a block that meets the
containment threshold must share one of the template's first few words, and only those are used as join keys.
Length and positional filters prune most candidates before the overlap is computed. Everything runs as
Spark SQL, and no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.llm.frames import select_document_texts, text_key, join_findings

# Words are runs of digits, ASCII letters and non-ASCII characters; only A to Z are lowercased. Separators are
# listed individually because Java then matches them with a lookup table, several times faster than ranges.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Capped because the templates and their vocabulary are shipped with every task.
MAX_TEMPLATE_WORDS = 100_000
_MIN_STRIDE = 32


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. If ``phrase`` is set, all its words must appear consecutively and in order."""

    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        lowercased = self.text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        return [word for word in re.split(_SEPARATOR_PATTERN, lowercased) if word]


# Exact phrases, followed by distinctive sentences from the standard notices of common licenses.
LICENSE_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY", phrase=True),
    LicenseTemplate("gpl", "General Public License", phrase=True),
    LicenseTemplate("reserved", "All rights reserved", phrase=True),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseTemplate(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution International License",
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the GNU GPL",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate("mit", "Licensed under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_PREFIX_SCHEMA = (
    "ARRAY<STRUCT<word STRING, template INT, label STRING, phrase ARRAY<STRING>, wanted ARRAY<STRING>, "
    "needed INT, words_left INT>>"
)


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATOR_PATTERN), "")


def _tokenize_text() -> Column:
    return _split(F.translate("text", string.ascii_uppercase, string.ascii_lowercase))


def _sort_words_by_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency. Other words cannot contribute to an overlap."""
    words = texts.select(F.explode_outer(_tokenize_text()).alias("word")).where(
        F.col("word").isin(*vocabulary)
    )
    counts = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    sorted_vocabulary: list[str],
    threshold: float,
) -> DataFrame:
    """Index each template by its prefix words. A block that contains none of them cannot reach the threshold."""
    word_ranks = {word: position for position, word in enumerate(sorted_vocabulary)}
    rows = []
    for template_index, template in enumerate(templates):
        template_words = sorted(set(template.words), key=word_ranks.get)
        min_overlap = (
            len(template_words)
            if template.phrase
            else math.ceil(round(threshold * len(template_words), 9))
        )
        phrase = template.words if template.phrase else None
        template_fields = {
            "template": template_index,
            "label": template.label,
            "phrase": phrase,
            "wanted": template_words,
            "needed": min_overlap,
        }
        rows += [
            {
                **template_fields,
                "word": word,
                "words_left": len(template_words) - position,
            }
            for position, word in enumerate(
                template_words[: len(template_words) - min_overlap + 1]
            )
        ]
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), _PREFIX_SCHEMA))
    )


def get_block_stride(templates: Sequence[LicenseTemplate]) -> int:
    """Return the block stride in words. Blocks are twice this long, so every notice fits entirely in some block."""
    return max(_MIN_STRIDE, *(len(template.words) for template in templates))


def find_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find every block that contains at least a ``threshold`` fraction of a template's distinct words.

    Returns ``doc_id``, ``text_key``, ``template`` (its index), ``label``, ``block_start`` (a zero-based word
    offset) and ``containment``. For phrase templates, ``starts`` lists the offsets of exact matches, each
    reported in only one block, and blocks with no exact match are dropped. For other templates it is null.
    Duplicate input rows are reported once.
    """
    word_counts = [len(template.words) for template in templates]
    if not (
        0 < threshold <= 1
        and word_counts
        and min(word_counts)
        and sum(word_counts) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"need a threshold in (0, 1] and templates with 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    texts = select_document_texts(docs)
    stride = get_block_stride(templates)
    sorted_vocabulary = _sort_words_by_frequency(
        texts, {word for template in templates for word in template.words}
    )
    prefix_index = _build_prefix_index(
        docs.sparkSession, templates, sorted_vocabulary, threshold
    )
    block_words = (
        texts.select("doc_id", text_key(), _tokenize_text().alias("words"))
        .withColumn(
            "block_start",
            F.expr(
                f"explode_outer(sequence(0, greatest(size(words) - 1, 0), {stride}))"
            ),
        )
        .selectExpr(
            "doc_id",
            "text_key",
            "block_start",
            f"slice(words, block_start + 1, {2 * stride}) AS block",
        )
        # array_intersect preserves the order of its first argument, so this also sorts the block's words.
        .withColumn("held", F.array_intersect(F.lit(sorted_vocabulary), "block"))
        .select("*", F.posexplode_outer("held").alias("position", "word"))
    )
    candidates = block_words.join(F.broadcast(prefix_index), "word").where(
        "size(held) >= needed AND least(size(held) - position, words_left) >= needed"
    )
    phrase_offsets_sql = f"filter(sequence(0, {stride - 1}), i -> slice(block, i + 1, size(phrase)) = phrase)"
    return (
        candidates.withColumn("shared", F.array_intersect("wanted", "held"))
        .where("size(shared) >= needed AND get(shared, 0) = word")
        .selectExpr(
            "doc_id",
            "text_key",
            "template",
            "label",
            "CAST(block_start AS BIGINT)",
            "size(shared) / size(wanted) AS containment",
            f"if(phrase IS NULL, NULL, transform({phrase_offsets_sql}, i -> CAST(block_start + i AS BIGINT))) AS starts",
        )
        .distinct()
        .where("starts IS NULL OR size(starts) > 0")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Aggregate :func:`find_notices` matches into one row per input row, including duplicates and null ids.

    Returns ``doc_id``, ``n_words``, the sorted ``phrase_starts`` and ``phrase_labels`` of exact phrase matches,
    the ``labels`` of all matches, and the maximum containment as ``score``. Texts with no match, including
    null and empty ones, get empty arrays and a score of 0. Empty input returns no rows.
    """
    matches = (
        find_notices(docs, templates, threshold)
        .groupBy("doc_id", "text_key")
        .agg(
            F.expr("sort_array(flatten(collect_list(starts))) AS phrase_starts"),
            F.expr(
                "sort_array(collect_set(if(starts IS NULL, NULL, label))) AS phrase_labels"
            ),
            F.expr("sort_array(collect_set(label)) AS labels"),
            F.expr("max(containment) AS score"),
        )
    )
    n_words = F.size(_split(F.col("text"))).cast("long").alias("n_words")
    return join_findings(
        select_document_texts(docs).select("doc_id", text_key(), n_words), matches
    ).selectExpr(
        "doc_id",
        "n_words",
        *(
            f"coalesce({name}, array()) AS {name}"
            for name in ("phrase_starts", "phrase_labels", "labels")
        ),
        "coalesce(score, 0D) AS score",
    )
