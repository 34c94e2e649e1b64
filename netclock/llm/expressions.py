"""Row-level column expressions that run in near-linear time in the length of the row's text."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netclock.functions.sql import identifier


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(identifier(name))


def text_of(name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def extract_terms(text: Column) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z, as in ``words.split_terms``."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    while base_name in existing:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as top-level columns, replacing any with the same names.

    The struct is expanded through a generator, so filter pushdown cannot duplicate and re-evaluate its expression.
    """
    expanded = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(expanded).columns), expanded)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often ``func`` and its nested lambdas use it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers with a Hillis-Steele scan (stride doubles each step)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(items: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return bind_once(values, scan)


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so ``cut`` can extract substrings without scanning from the start."""
    return F.encode(text, "UTF-32")


def cut(code_points: Column, start: Column, end: Column) -> Column:
    """Return the substring from ``start`` to ``end`` (exclusive) of a text encoded by ``to_code_points``."""
    encoded_slice = F.substring(code_points, start * 4 + 1, (end - start) * 4)
    # The decoder strips one leading byte order mark, so prepend one to preserve any that is part of the text.
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), encoded_slice), "UTF-32")
