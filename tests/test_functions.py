"""Example-based and randomized tests for the key, provenance, glob, timestamp and JSON functions."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.support import frame, collect_records, collect_sorted_tuples, utc
from treeferry.functions import globs, keys, text, times
from treeferry.functions.items import build_provenance_metadata


def evaluate(spark, schema: str, rows: list[tuple], expression: Column) -> list:
    return [
        row["value"]
        for row in collect_records(
            frame(spark, schema, rows).select(expression.alias("value"))
        )
    ]


def test_prefix_normalization_strips_outer_slashes_and_adds_trailing_slash(spark):
    cases = {
        "": "",
        "/": "",
        "raw": "raw/",
        "raw/": "raw/",
        "/raw/": "raw/",
        "//a//b/": "a//b/",
        " ": " /",
        None: "",
    }
    actual = evaluate(
        spark,
        "prefix STRING",
        [(prefix,) for prefix in cases],
        keys.normal_prefix(F.col("prefix")),
    )
    assert actual == list(cases.values())


def test_dest_key_concatenates_prefix_and_path(spark):
    cases = {
        ("", "a/b.txt", True): "a/b.txt",
        ("raw/", "a/b.txt", True): "raw/a/b.txt",
        ("raw", "/a/b.txt", True): "raw/a/b.txt",
        ("//a//b/", "//x//y.txt", True): "a//b/x//y.txt",
        ("raw", "../y.txt", True): "raw/../y.txt",
        ("raw", "x/y.txt", False): "raw/y.txt",
        ("raw", "x/y/", False): "raw/",
    }
    key_col = keys.dest_key(F.col("prefix"), F.col("path"), F.col("preserve"))
    assert evaluate(
        spark, "prefix STRING, path STRING, preserve BOOLEAN", list(cases), key_col
    ) == list(cases.values())


def test_key_prefixes_end_at_each_slash(spark):
    actual = evaluate(
        spark,
        "key STRING",
        [("",), ("a",), ("a//b",), ("/é/",)],
        keys.key_prefixes(F.col("key")),
    )
    assert actual == [[""], [""], ["", "a/", "a//"], ["", "/", "/é/"]]


def test_provenance_keeps_zero_size_and_drops_empty_modified_time(spark):
    metadata_col = build_provenance_metadata(
        F.lit("src_"), F.lit("id"), F.col("time"), F.col("size")
    )
    actual = evaluate(
        spark, "time STRING, size BIGINT", [("", 0), ("t", None)], metadata_col
    )
    assert [dict(entries) for entries in actual] == [
        {"src_file_id": "id", "src_size": "0"},
        {"src_file_id": "id", "src_modified_time": "t"},
    ]


def _evaluate_selection(spark, cases: list[tuple]) -> list[bool]:
    rows = [
        (name, globs.build_selection_regex(include, exclude))
        for name, include, exclude in cases
    ]
    return evaluate(
        spark,
        "name STRING, regex STRING",
        rows,
        globs.matches_selection(F.col("name"), F.col("regex")),
    )


def test_glob_syntax(spark):
    cases = [
        ("a.csv", [], [], True),
        ("a.csv", ["*.csv"], ["a*"], False),
        ("a.CSV", ["*.csv"], [], False),
        ("xa.csv", ["a*"], [], False),
        ("a.csv\n", ["*.csv"], [], False),
        ("a\nb", ["a?b"], [], True),
        (".h", ["*"], [], True),
        ("x/y.csv", ["*.csv"], [], True),
        ("a.csv", ["*.{csv,txt}"], [], False),
        ("b1", ["[!a]?"], [], True),
        ("b", ["[^a]"], [], False),
        ("a[", ["a["], [], True),
        ("[", ["[a[]"], [], True),
        ("]", ["[]a]"], [], True),
        ("[]", ["[]"], [], True),
        ("&", ["[a&&b]"], [], True),
        ("m", ["[z-a]"], [], False),
        ("\U0001f600", ["?"], [], True),
        ("a\\b", ["a\\b"], [], True),
        ("a", [None], [None], True),
        ("a" * 5000, ["*a" * 30 + "*b"], [], False),
    ]
    assert _evaluate_selection(spark, [case[:3] for case in cases]) == [
        case[3] for case in cases
    ]


_GLOB_FRAGMENTS = [*"ab*?[]!^\\.\né", "[a-c]", "[!a]", "[a-]", "[-b]"]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_glob_matching_agrees_with_fnmatch(spark, rng):
    def generate_string(fragments, length_limit: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(length_limit)))

    cases = [
        (
            generate_string("aabc[]!^-\\\né", 4),
            generate_string(_GLOB_FRAGMENTS + ["*"] * 4, 6),
        )
        for _ in range(3000)
    ]
    actual = _evaluate_selection(spark, [(name, [glob], []) for name, glob in cases])
    assert [
        case for case, selected in zip(cases, actual) if selected != fnmatchcase(*case)
    ] == []


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    cases = {
        "2025-03-01T07:15:00.250Z": utc(2025, 3, 1, 7, 15, 0, 250000),
        "2025-03-01T07:15:00-01:30": utc(2025, 3, 1, 8, 45),
        "2025-03-01T07:15:00.1234567Z": None,
        "2025-03-01T07:15:00": None,
        "2025-03-01 07:15:00Z": None,
        "2025-03-01T07:15:00Z\n": None,
        "2025-02-30T07:15:00Z": None,
        "2025-03-01T24:00:00Z": None,
        "": None,
    }
    actual = evaluate(
        spark,
        "time STRING",
        [(time,) for time in cases],
        times.parse_timestamp(F.col("time")),
    )
    assert actual == list(cases.values())


def test_truncates_to_utc_date_and_hour_including_before_epoch(spark):
    rows = [(utc(2025, 3, 1, 23, 59, 59),), (utc(1969, 12, 31, 23, 30),)]
    truncated_col = F.struct(
        times.to_utc_date(F.col("at")).alias("day"),
        times.truncate_to_utc_hour(F.col("at")).alias("hour"),
    )
    assert evaluate(spark, "at TIMESTAMP", rows, truncated_col) == [
        {"day": timestamp.date(), "hour": timestamp.replace(minute=0, second=0)}
        for (timestamp,) in rows
    ]


def test_json_parsing_requires_exactly_one_complete_object(spark):
    # The invalid lines are synthetic and deliberately malformed.
    valid_lines = ['{"a": "x"}', ' {"b": [1, {}], "a": "w", "a": "x"}\n']
    invalid_lines = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"}{}',
        '{"a": "x"},{}',
        '{"a": "x"}]}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
    ]
    invalid_lines += [
        '{"a": "x",}',
        '{"a": "x", "b": NaN}',
        '{"a": "x", "b": {"c": 1,}}',
        "null",
        '"a"',
        "1",
        "",
        None,
    ]
    lines_df = frame(
        spark, "line STRING", [(line,) for line in valid_lines + invalid_lines]
    )
    parsed = collect_records(
        text.with_json_object(lines_df, F.col("line"), "a STRING", "value")
    )
    assert [row["value"] for row in parsed] == [{"a": "x"}] * len(valid_lines) + [
        None
    ] * len(invalid_lines)


def test_json_number_to_long_accepts_decimal_and_scientific_notation(spark):
    numbers = [
        ("12",),
        ("12.0",),
        ("1.2e1",),
        ("9223372036854775807",),
        ("1e30",),
        ("x",),
    ]
    actual = evaluate(spark, "n STRING", numbers, text.json_number_to_long(F.col("n")))
    assert actual == [12, 12, 12, 2**63 - 1, None, None]


def test_column_globs_select_same_names_as_literal_globs(spark):
    rng = random.Random(7)
    alphabet = [*"ab-z!^%$|\\\n😀[]?*", "[a-", "[!", "[]", "*", "]"]

    def generate_string(max_fragments: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_fragments)))

    def generate_globs() -> list[str | None] | None:
        wildcard_glob = f"*{generate_string(2)}*{generate_string(2)}*"
        return rng.choice(
            [
                None,
                [],
                [None],
                ["*"],
                [generate_string(6)],
                [f"[{generate_string(4)}]*", None, wildcard_glob],
            ]
        )

    rules = [(generate_globs(), generate_globs()) for _ in range(1500)]
    rows = [
        (
            *rule,
            globs.build_selection_regex(*rule),
            [generate_string(3) for _ in range(30)],
        )
        for rule in rules
    ]
    rules_df = frame(
        spark,
        "include ARRAY<STRING>, exclude ARRAY<STRING>, fixed STRING, names ARRAY<STRING>",
        rows,
    )
    regex_col = globs.build_selection_regex_column(F.col("include"), F.col("exclude"))
    exploded_df = rules_df.select(
        "fixed", regex_col.alias("regex"), "names"
    ).withColumn("name", F.explode("names"))
    matches_df = exploded_df.select(
        *(
            globs.matches_selection(F.col("name"), F.col(column))
            for column in ("fixed", "regex")
        )
    )
    assert collect_sorted_tuples(matches_df.distinct()) == [
        (False, False),
        (True, True),
    ]
