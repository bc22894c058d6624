"""Shell-style glob matching, implemented by translating globs to Java regular expressions.

Matching is case-sensitive and covers the whole name. ``*`` matches any text, ``?`` one code point, and
``[a-c]`` or ``[!a-c]`` one code point in or outside a character class, where a leading ``]`` is literal.
Everything else is literal, including braces, backslashes, ``^`` and an unclosed ``[``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_GLOB_TOKEN_PATTERN = re.compile(r"\*+|\[(?:!.|[^!])[^\]]*\]|.", re.DOTALL)
_CHAR_CLASS_MEMBER_PATTERN = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_NEVER_MATCH_REGEX = "(?!)"
# Placeholder for "*" during SQL glob translation. It can't collide with a literal, since all literals are escaped.
_STAR_PLACEHOLDER = "%"


def _escape_char(char: str) -> str:
    return char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):x}}}"


def _translate_char_token(token: str) -> str:
    if token == "?":
        return "."
    if len(token) == 1:
        return _escape_char(token)
    negated = token[1] == "!"
    char_ranges = [
        (low, high or low)
        for low, high in _CHAR_CLASS_MEMBER_PATTERN.findall(token[1 + negated : -1])
    ]
    class_body = "".join(
        f"{_escape_char(low)}-{_escape_char(high)}"
        for low, high in char_ranges
        if low <= high
    )
    if not class_body:
        return "." if negated else _NEVER_MATCH_REGEX
    return f"[{'^' if negated else ''}{class_body}]"


def _translate_glob(glob: str) -> str:
    segments = [""]
    for token in _GLOB_TOKEN_PATTERN.findall(glob):
        if token[0] == "*":
            segments.append("")
        else:
            segments[-1] += _translate_char_token(token)
    if len(segments) == 1:
        return segments[0]
    # Atomic groups match each inner segment at its first occurrence, which prevents exponential
    # backtracking without losing any matches.
    inner_regex = "".join(f"(?>.*?{segment})" for segment in segments[1:-1])
    return f"{segments[0]}{inner_regex}.*{segments[-1]}"


def _globs_to_regex(globs: Sequence[str]) -> str:
    return "(?:" + "|".join(map(_translate_glob, globs)) + r")\z"


def build_selection_regex(
    include: Iterable[str | None] | None, exclude: Iterable[str | None] | None
) -> str | None:
    """Build a regex for names that match an include glob and no exclude glob, or None if no filter is needed.

    An empty include list matches every name. Null elements are ignored.
    """
    include_globs, exclude_globs = (
        [] if globs is None else [glob for glob in globs if glob is not None]
        for globs in (include, exclude)
    )
    conditions = [f"(?!{_globs_to_regex(exclude_globs)})"] if exclude_globs else []
    if include_globs and "*" not in include_globs:
        conditions.append(_globs_to_regex(include_globs))
    return r"(?s)\A" + "".join(conditions) if conditions else None


def matches_glob_filters(
    name: Column, include: Iterable[str] | None, exclude: Iterable[str] | None
) -> Column:
    """Return whether ``name`` passes static lists of include and exclude globs."""
    regex = build_selection_regex(include, exclude)
    return F.lit(True) if regex is None else name.rlike(regex)


def _escape_char_column(text: Column) -> Column:
    """Return the first character of ``text`` as a regex hex escape."""
    return F.concat(F.lit("\\x{"), F.hex(F.ascii(text)), F.lit("}"))


def _translate_token_column(token: Column) -> Column:
    negated = token.startswith("[!")
    char_ranges = F.regexp_extract_all(
        F.regexp_replace(token, r"\A\[!?|\]\z", ""),
        F.lit(f"(?s){_CHAR_CLASS_MEMBER_PATTERN.pattern}"),
        0,
    )

    def translate_range(char_range: Column) -> Column:
        high = F.substring(char_range, -1, 1)
        return F.when(
            F.ascii(char_range) <= F.ascii(high),
            F.concat_ws(
                "-", _escape_char_column(char_range), _escape_char_column(high)
            ),
        )

    class_body = F.array_join(F.transform(char_ranges, translate_range), "")
    return (
        F.when(token.startswith("*"), _STAR_PLACEHOLDER)
        .when(token == "?", ".")
        .when(F.length(token) == 1, _escape_char_column(token))
        .when(class_body == "", F.when(negated, ".").otherwise(_NEVER_MATCH_REGEX))
        .otherwise(
            F.concat(F.when(negated, "[^").otherwise("["), class_body, F.lit("]"))
        )
    )


def _globs_to_regex_column(globs: Column) -> Column:
    def translate(glob: Column) -> Column:
        tokens = F.regexp_extract_all(
            glob, F.lit(f"(?s){_GLOB_TOKEN_PATTERN.pattern}"), 0
        )
        template = F.array_join(F.transform(tokens, _translate_token_column), "")
        return F.regexp_replace(
            template,
            f"{_STAR_PLACEHOLDER}([^{_STAR_PLACEHOLDER}]*)(?={_STAR_PLACEHOLDER})",
            "(?>.*?$1)",
        )

    alternation = F.replace(
        F.array_join(F.transform(globs, translate), "|"),
        F.lit(_STAR_PLACEHOLDER),
        F.lit(".*"),
    )
    return F.when(F.size(globs) > 0, F.concat(F.lit("(?:"), alternation, F.lit(r")\z")))


def build_selection_regex_column(include: Column, exclude: Column) -> Column:
    """Build the equivalent of :func:`build_selection_regex` from glob array columns, without a Python UDF.

    Apply it once per job, not once per file.
    """
    include_globs = F.array_compact(include)
    exclude_globs = F.array_compact(exclude)
    conditions = F.concat_ws(
        "",
        F.concat(F.lit("(?!"), _globs_to_regex_column(exclude_globs), F.lit(")")),
        F.when(
            ~F.array_contains(include_globs, "*"), _globs_to_regex_column(include_globs)
        ),
    )
    return F.when(conditions != "", F.concat(F.lit(r"(?s)\A"), conditions))


def matches_selection(name: Column, regex: Column) -> Column:
    """Return whether ``name`` matches a regex from :func:`build_selection_regex_column`. A null regex matches all."""
    # Unlike rlike, regexp_instr caches the compiled pattern across consecutive rows with the same regex.
    return regex.isNull() | (F.regexp_instr(name, regex) > 0)
