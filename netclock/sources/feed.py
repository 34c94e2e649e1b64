"""Strict parsing of the raw text feed into event log rows, with a validation result for every line.

Spark's built-in readers repair broken quoting, trim values and stop after the first JSON value. A repaired
line would silently skew a KPI, so the syntax is validated here and ambiguous lines are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.sources.schemas import EVENT_LOG_SCHEMA, LOG_TEXT_WIDTH, TIME

VERDICT_OK = "ok"

_TIMESTAMP_COLUMNS = [
    field.name for field in EVENT_LOG_SCHEMA if field.dataType == TIME
]
_STRING_COLUMNS = [
    name for name in EVENT_LOG_SCHEMA.names if name not in _TIMESTAMP_COLUMNS
]

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_LINE_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(EVENT_LOG_SCHEMA) - 1}}}\z"
)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse each line according to its format. Formats other than ``csv`` and ``json`` get the verdict unknown_format."""
    unknown_format_df = feed.filter(
        "(line_format in ('csv', 'json')) is not true"
    ).withColumn("verdict", F.lit("unknown_format"))
    return (
        parse_csv_lines(feed)
        .unionByName(parse_json_lines(feed))
        .unionByName(unknown_format_df, allowMissingColumns=True)
    )


def parse_csv_lines(feed: DataFrame) -> DataFrame:
    """Parse the ``csv`` lines, adding ``verdict`` and the event log columns. Fields must be in schema order.

    The verdict is the first of malformed, header, bad_time and too_long that applies, otherwise ok.
    Empty fields become null, and all event log columns are null for rejected lines.
    """
    raw_fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    lines_df = feed.filter("line_format = 'csv'").withColumn(
        "raw", F.when(F.col("line_text").rlike(_CSV_LINE_PATTERN), raw_fields)
    )
    field_cols = [
        _unquote(F.col("raw")[index]).alias(name)
        for index, name in enumerate(EVENT_LOG_SCHEMA.names)
    ]
    header = F.struct(*[F.lit(name).alias(name) for name in EVENT_LOG_SCHEMA.names])
    lines_df = lines_df.withColumn(
        "fields", F.when(F.isnotnull("raw"), F.struct(*field_cols))
    ).drop("raw")
    return _cast_and_validate(lines_df, F.col("fields") == header)


def parse_json_lines(feed: DataFrame) -> DataFrame:
    """Parse the ``json`` lines, adding ``verdict`` and the event log columns. Each line must be exactly one object.

    The verdict is the first of malformed, bad_time and too_long that applies, otherwise ok. Missing fields
    become null and unknown fields are ignored.
    """
    # Parse the line as an array element between two sentinels that hold its hash. A line cannot contain its own hash,
    # so finding both sentinels intact proves that the line is a single JSON value and did not escape the array.
    line_hash = F.md5("line_text")
    sentinel = F.concat(F.lit('{"content":"'), line_hash, F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        "line_text",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    fields_ddl = ", ".join(f"{name} string" for name in EVENT_LOG_SCHEMA.names)
    parsed = F.from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}>>, error string",
        _STRICT_JSON_OPTIONS,
    )
    first_hash, last_hash = (
        F.get("parsed.items", index)["content"] for index in (0, 2)
    )
    is_well_formed = (
        F.isnull("parsed.error")
        & (F.size("parsed.items") == 3)
        & (first_hash == line_hash)
        & (last_hash == line_hash)
    )
    lines_df = feed.filter("line_format = 'json'").withColumn("parsed", parsed)
    return _cast_and_validate(
        lines_df.withColumn(
            "fields", F.when(is_well_formed, F.get("parsed.items", 1))
        ).drop("parsed"),
        F.lit(False),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unescaped).otherwise(field)
    )


def _cast_and_validate(lines_df: DataFrame, is_header: Column) -> DataFrame:
    """Cast and validate ``fields``, a struct of strings that is null for malformed lines."""
    fields = F.col("fields")
    timestamp_cols = [
        F.when(
            fields[name].rlike(_TIMESTAMP_PATTERN), fields[name].try_cast(TIME)
        ).alias(name)
        for name in _TIMESTAMP_COLUMNS
    ]
    bad_time_sql = " or ".join(
        f"fields.{name} is not null and times.{name} is null"
        for name in _TIMESTAMP_COLUMNS
    )
    too_long_sql = " or ".join(
        f"length(fields.{name}) > {LOG_TEXT_WIDTH}" for name in _STRING_COLUMNS
    )
    verdict = (
        F.when(fields.isNull(), "malformed")
        .when(is_header, "header")
        .when(F.expr(bad_time_sql), "bad_time")
        .when(F.expr(too_long_sql), "too_long")
        .otherwise(VERDICT_OK)
    )
    output_exprs = [
        f"if(verdict = '{VERDICT_OK}', {'times' if name in _TIMESTAMP_COLUMNS else 'fields'}.{name}, null) as {name}"
        for name in EVENT_LOG_SCHEMA.names
    ]
    validated_df = lines_df.withColumn("times", F.struct(*timestamp_cols)).withColumn(
        "verdict", verdict
    )
    return validated_df.selectExpr("* except (fields, times)", *output_exprs)
