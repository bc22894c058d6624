"""Number and JSON helpers for string columns. Parsing is strict: invalid input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# Control characters that have a two-character JSON escape sequence.
_SHORT_ESCAPES = {"\b": "b", "\f": "f", "\n": "n", "\r": "r", "\t": "t"}


def digits_to_long(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a long. Return null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.cast("bigint"))


def json_number_to_long(text: Column) -> Column:
    """Cast a JSON number read as a string, such as ``12``, ``12.0`` or ``1.2e1``, to a long."""
    return F.coalesce(
        text.try_cast("bigint"), text.try_cast("decimal(38,0)").try_cast("bigint")
    )


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive ``expr`` once per row despite downstream filters."""
    # Predicate pushdown would inline a projected expression into each filter, but it can't cross a generator.
    return df.withColumn(col_name, F.explode(F.array(expr)))


def with_json_object(
    df: DataFrame, text: Column, fields_ddl: str, col_name: str
) -> DataFrame:
    """Parse ``text`` with schema ``fields_ddl`` into ``col_name``, which is null unless it is one complete object.

    On its own, ``from_json`` stops after the first value and returns partial results on error. Parsing
    the text as the first of exactly two array elements rejects both truncated input and trailing content.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit(",null]}"))
    parsed = F.from_json(
        wrapped,
        f"`values` ARRAY<STRUCT<{fields_ddl}>>, malformed STRING",
        _STRICT_JSON_OPTIONS,
    )
    unwrap_sql = f"if({col_name}.malformed IS NULL AND size({col_name}.values) = 2, {col_name}.values[0], NULL)"
    return with_column_evaluated_once(df, col_name, parsed).withColumn(
        col_name, F.expr(unwrap_sql)
    )


def to_json_string(text: Column) -> Column:
    """Serialize ``text`` as a JSON string literal, or ``null`` for null input.

    Characters outside printable ASCII use JSON's short escapes or are escaped as UTF-16 code units.
    """

    def escape(segment: Column) -> Column:
        escaped = F.when(F.ascii(segment).between(ord(" "), ord("~")), segment)
        for char, letter in _SHORT_ESCAPES.items():
            escaped = escaped.when(segment == char, f"\\{letter}")
        return escaped.otherwise(
            F.regexp_replace(
                F.lower(F.hex(F.encode(segment, "UTF-16BE"))), "....", r"\\u$0"
            )
        )

    quoted = F.concat(F.lit('"'), F.regexp_replace(text, r'["\\]', r"\\$0"), F.lit('"'))
    segments = F.regexp_extract_all(quoted, F.lit("[ -~]+|[^ -~]"), 0)
    serialized = F.when(
        quoted.rlike("[^ -~]"), F.array_join(F.transform(segments, escape), "")
    ).otherwise(quoted)
    return F.coalesce(serialized, F.lit("null"))
