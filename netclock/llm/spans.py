"""Column expressions for text spans: arrays of structs whose first fields are ``start`` and ``end``.

Offsets are in code points, and ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from netclock.llm.expressions import to_code_points, cut, bind_once, prefix_scan


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost non-overlapping match. Matches must be non-empty."""

    def build_spans(values: Column) -> Column:
        segment_lengths = F.zip_with(
            F.split(text, pattern),
            values,
            lambda gap, value: F.length(F.concat_ws("", gap, value)),
        )
        return bind_once(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda ends: F.transform(
                values,
                lambda value, i: F.struct(
                    (ends[i] - F.length(value)).alias("start"),
                    ends[i].alias("end"),
                    value.alias("value"),
                ),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return bind_once(
        matches,
        lambda values: F.when(F.size(values) > 0, build_spans(values)).otherwise(
            F.array()
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each character inside a span with a newline, preserving the offsets of all other characters."""

    def remove_overlaps(sorted_spans: Column) -> Column:
        def clip_spans(max_ends: Column) -> Column:
            def clip_span(span: Column, i: Column) -> Column:
                start = F.greatest(span["start"], F.get(max_ends, i - 1))
                return F.struct(start.alias("start"), span["end"].alias("end"))

            return F.filter(
                F.transform(sorted_spans, clip_span),
                lambda span: span["start"] < span["end"],
            )

        return bind_once(prefix_scan(sorted_spans["end"], F.greatest), clip_spans)

    disjoint_spans = bind_once(F.sort_array(spans), remove_overlaps)
    return bind_once(
        disjoint_spans,
        lambda parts: replace_spans(
            text, parts, lambda s: F.repeat(F.lit("\n"), s["end"] - s["start"])
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. Overlapping spans are merged and use the first one's replacement."""

    def rebuild_text(
        sorted_spans: Column, max_ends: Column, code_points: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= previous_end,
                F.concat(
                    cut(code_points, previous_end, span["start"]), replacement(span)
                ),
            )

        suffix = cut(code_points, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.concat_ws("", F.transform(sorted_spans, build_segment)), suffix
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return bind_once(
            max_ends,
            lambda ends: bind_once(
                to_code_points(text),
                lambda code_points: rebuild_text(sorted_spans, ends, code_points),
            ),
        )

    return F.when(
        F.size(spans) > 0, bind_once(F.sort_array(spans), replace_sorted_spans)
    ).otherwise(text)
