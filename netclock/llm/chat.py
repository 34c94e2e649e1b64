"""Build training examples from multi-speaker dialogues by perspective rotation, using only built-in Spark functions.

Each dialogue is rendered once per participant, with that participant as the assistant and the others as named
users. Loss applies only to that participant's messages, so each message is trained on exactly once. A rendering is
stored as one row per message, with offsets computed by a running sum, so dialogues can be of any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netclock.llm.expressions import column, text_of
from netclock.operators.salting import Lookup
from netclock.session import SLICE_ROWS_CONF, pin, get_int_conf, get_shuffle_partitions

UNKNOWN_SPEAKER = "unknown"

_MESSAGE_SORT_COLUMNS = ("unnumbered", "turn", "author", "text")
# Identifies the consecutive messages rendered by one task. The dialogue ID is wrapped in a struct for null-safe joins.
_RANGE_KEY = ["dialogue", "range_no"]


@dataclass(frozen=True)
class ChatTemplate:
    """The start and end markers that delimit a message. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, so a message cannot end early or inject another one."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_speaker_perspectives(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    system_speakers: Sequence[str] = ("system",),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each full dialogue from the perspective of each participant.

    Returns one row per ``conv_id``, ``speaker`` and ``message_no``, with the message's ``role`` in that perspective,
    its rendered ``text`` and its ``start`` offset in the full rendering. Loss applies to the speaker's own content
    and end marker, from ``loss_start`` to ``loss_end`` (exclusive) in the full rendering. Offsets are in code points.
    Messages from ``system_speakers`` remain system messages in every perspective.

    Messages are ordered by turn, nulls last, with ties broken by speaker and text. Rows are deduplicated on all four
    input columns. Null text is treated as empty. A message with a null speaker becomes context from a user named
    ``unknown``, and rows with a null ID form a single dialogue. Dialogues without participants and empty input
    produce no rows. Other columns are ignored.
    """
    df = messages.select(
        F.struct(column(id_col).alias("id")).alias("dialogue"),
        F.lit(0).alias("range_no"),
        column(turn_col).isNull().alias("unnumbered"),
        column(turn_col).alias("turn"),
        column(speaker_col).cast("string").alias("author"),
        text_of(text_col).alias("text"),
    )
    author = F.col("author")
    render_cols = _build_render_columns(template, system_speakers)
    author_counts = pin(df.groupBy("dialogue", "author").count())
    participants = author_counts.filter(
        author.isNotNull() & ~author.isin(*system_speakers)
    )
    participants = participants.select("dialogue", author.alias("speaker"))
    views = participants.selectExpr(
        "*", "0 as range_no", "0L as messages_before", "0L as chars_before"
    )

    # Only dialogues with too many rows for one task are split into multiple ranges.
    sizes = author_counts.groupBy("dialogue").agg(
        F.expr("sum(count) * count(*) as size")
    )
    oversized = Lookup(
        sizes.filter(
            F.col("size") > get_int_conf(messages.sparkSession, SLICE_ROWS_CONF)
        ).drop("size"),
        ["dialogue"],
    )
    if oversized.row_count:
        ranges, range_views = _partition_by_range(
            oversized.matching(df), participants, F.length(render_cols["segment"])
        )
        df, views = oversized.not_matching(df).unionByName(
            ranges
        ), oversized.not_matching(views).unionByName(range_views)

    # Combine the range key into one struct so a single shuffle suffices, even when range_no is a constant.
    df, views = (
        side.withColumn("range", F.struct(*_RANGE_KEY)).drop(*_RANGE_KEY)
        for side in (df, views)
    )
    window = Window.partitionBy("range", "speaker").orderBy(*_MESSAGE_SORT_COLUMNS)
    end = F.col("chars_before") + F.sum(F.length("segment")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    segments = (
        df.repartition("range").distinct().join(views, "range").withColumns(render_cols)
    )
    return segments.withColumns(
        {"place": F.row_number().over(window), "stop": end}
    ).selectExpr(
        "range.dialogue.id as conv_id",
        "speaker",
        "messages_before + place - 1 as message_no",
        "role",
        "stop - length(segment) as start",
        "segment as text",
        "if(role = 'assistant', stop - length(segment) + length(header), null) as loss_start",
        "if(role = 'assistant', stop - 1, null) as loss_end",
    )


def assemble_examples(segments: DataFrame, part_chars: int) -> DataFrame:
    """Concatenate the output of ``render_speaker_perspectives`` into examples for a limited context window.

    Returns ``conv_id``, ``speaker``, ``part``, the part's ``text`` and the ``loss_spans`` within that text.

    Part n contains the complete messages that start in the n-th block of ``part_chars`` code points of the rendering.
    Later parts are prefixed with the first part's system messages. Other columns are ignored, and empty input
    produces empty output.
    """
    if part_chars < 1:
        raise ValueError("A part must have room for at least one character.")
    view = F.struct("conv_id", "speaker").alias("view")
    part = F.expr(f"start div {part_chars} as part")
    keyed_segments = segments.select(
        view, part, "role", "start", "text", "loss_start", "loss_end"
    )
    full_text = F.concat_ws(
        "", F.sort_array(F.collect_set(F.struct("start", "text")))["text"]
    )
    loss_span = F.when(F.isnotnull("loss_start"), F.struct("loss_start", "loss_end"))
    parts = keyed_segments.groupBy("view", "part").agg(
        F.min("start").alias("first"),
        full_text.alias("text"),
        F.sort_array(F.collect_set(loss_span)).alias("losses"),
    )
    prompts = (
        keyed_segments.filter("part = 0 and role = 'system'")
        .groupBy("view")
        .agg(full_text.alias("prompt"))
    )
    prompt = F.expr("if(part > 0, coalesce(prompt, ''), '')")

    def rebase_span(span: Column) -> Column:
        offsets = {
            side: span[f"loss_{side}"] - F.col("first") + F.length(prompt)
            for side in ("start", "end")
        }
        return F.struct(*[offset.alias(side) for side, offset in offsets.items()])

    text = F.concat(prompt, "text").alias("text")
    spans = F.transform("losses", rebase_span).alias("loss_spans")
    return parts.join(prompts, "view", "left").select("view.*", "part", text, spans)


def _build_render_columns(
    template: ChatTemplate, system_speakers: Sequence[str]
) -> dict[str, Column]:
    """Build the ``role``, ``header`` and full ``segment`` columns for a message from a speaker's perspective."""
    author = F.col("author")
    role = F.when(author == F.col("speaker"), "assistant").when(
        author.isin(*system_speakers), "system"
    )
    name = template.defused(
        F.regexp_replace(F.coalesce(author, F.lit(UNKNOWN_SPEAKER)), r"\s", "_")
    )
    header = F.concat(
        F.lit(template.start),
        role.otherwise(F.concat(F.lit("user name="), name)),
        F.lit("\n"),
    )
    segment = F.concat(
        header, template.defused(F.col("text")), F.lit(f"{template.end}\n")
    )
    return {"role": role.otherwise("user"), "header": header, "segment": segment}


def _partition_by_range(
    df: DataFrame, participants: DataFrame, char_count: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the range-partitioned messages, and the message and character offsets per range and participant."""
    partitioned = df.distinct().repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "dialogue", *_MESSAGE_SORT_COLUMNS
    )
    # Materialize so the range assignments stay stable if a lost task is retried.
    ranges = pin(partitioned.withColumn("range_no", F.spark_partition_id()))
    views = ranges.select(*_RANGE_KEY).distinct().join(participants, "dialogue")
    sizes = ranges.join(views, _RANGE_KEY).groupBy(*_RANGE_KEY, "speaker")
    sizes = sizes.agg(F.count("*").alias("messages"), F.sum(char_count).alias("chars"))
    window = Window.partitionBy("dialogue", "speaker").orderBy("range_no")
    offset_cols = [
        (F.sum(name).over(window) - F.col(name)).alias(f"{name}_before")
        for name in ("messages", "chars")
    ]
    return ranges, sizes.select(*_RANGE_KEY, "speaker", *offset_cols)
