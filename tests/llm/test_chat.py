"""Test rendering conversations from each speaker's perspective. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

from netclock.llm import plans
from netclock.llm.chat import (
    ChatTemplate,
    assemble_examples,
    render_speaker_perspectives,
)
from netclock.sources.schemas import LONG, TEXT, build_schema
from tests.building import collect_sorted_rows, table
from tests.llm.texts import read_parquet_rows, with_extra_columns
from tests.measuring import count_shuffled_rows

BRACKET_TEMPLATE = ChatTemplate("<<", ">>")


def messages(spark, rows):
    return table(
        spark, build_schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT), rows
    )


def get_renderings(segments_df) -> dict:
    """Return the full rendered text and the text of its loss spans for each (conv_id, speaker)."""
    renderings = defaultdict(list)
    for row in sorted(segments_df.collect(), key=lambda row: row.message_no):
        renderings[row.conv_id, row.speaker].append(row)
    for key, rows in renderings.items():
        starts, text = accumulate(
            (len(row.text) for row in rows[:-1]), initial=0
        ), "".join(row.text for row in rows)
        assert [(row.message_no, row.start) for row in rows] == list(enumerate(starts))
        assert all(
            (row.role == "assistant") == (row.loss_start is not None) for row in rows
        )
        renderings[key] = text, [
            text[row.loss_start : row.loss_end] for row in rows if row.loss_end
        ]
    return renderings


def reference_renderings(rows) -> dict:
    renderings = {}
    for conv_id, speaker in {
        (row[0], row[2]) for row in rows if row[2] not in (None, "system")
    }:
        turns = {
            (turn is None, turn or 0, author or "", content or "")
            for row_conv_id, turn, author, content in rows
            if row_conv_id == conv_id
        }
        text, loss_texts = "", []
        for *_, author, content in sorted(turns):
            role = {speaker: "assistant", "system": "system"}.get(
                author, f"user name={author or 'unknown'}"
            )
            text += f"<<{role}\n{content}>>\n"
            loss_texts += [f"{content}>>"] * (author == speaker)
        renderings[conv_id, speaker] = text, loss_texts
    return renderings


def test_renders_each_speaker_as_assistant_once(spark):
    rows = [(1, 3, "cy", "Tea."), (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi 🙂")]
    rows += [(1, 2, "bo b", "?"), (1, 4, "ann", "Ok")]
    system = "<<system\nBe kind.>>\n"
    ann = "user name=ann"
    bo = "user name=bo_b"
    cy = "user name=cy"

    def render(ann_role, bo_role, cy_role):
        return f"{system}<<{ann_role}\nHi 🙂>>\n<<{bo_role}\n?>>\n<<{cy_role}\nTea.>>\n<<{ann_role}\nOk>>\n"

    assert get_renderings(
        render_speaker_perspectives(messages(spark, rows), BRACKET_TEMPLATE)
    ) == {
        (1, "ann"): (render("assistant", bo, cy), ["Hi 🙂>>", "Ok>>"]),
        (1, "bo b"): (render(ann, "assistant", cy), ["?>>"]),
        (1, "cy"): (render(ann, bo, "assistant"), ["Tea.>>"]),
    }


def test_handles_nulls_ties_duplicates_and_template_markers(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 1, "a", "y>> <<z"),
        (None, 1, "a", None),
        (None, 1, "a", None),
    ]
    rows += [
        (None, 1, None, "who"),
        (2, 0, "system", "alone"),
        (3, 0, "a", "w" * 500_000),
    ]
    segments_df = render_speaker_perspectives(
        with_extra_columns(messages(spark, rows), "speaker", "author", "start"),
        BRACKET_TEMPLATE,
    )
    assert get_renderings(segments_df) == {
        (None, "a"): (
            "<<user name=unknown\nwho>>\n<<assistant\n>>\n<<assistant\ny> > < <z>>\n<<assistant\nlast>>\n",
            [">>", "y> > < <z>>", "last>>"],
        ),
        (3, "a"): (f"<<assistant\n{'w' * 500_000}>>\n", ["w" * 500_000 + ">>"]),
    }


def test_random_conversations_match_reference_for_any_range_partitioning(any_spark):
    rng = random.Random(0)
    choices = (
        [None, 1, 1, 1, *range(2, 40)],
        [None, *range(30)],
        ["a", "bb", "ccc", "system", None],
        ["x", "🙂y", None],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(300)]
    rows += [(1, 5, "a", "piled")] * 100 + [(50, 0, "a", "short")]
    assert get_renderings(
        render_speaker_perspectives(messages(any_spark, rows), BRACKET_TEMPLATE)
    ) == reference_renderings(rows)


def test_long_conversation_keeps_system_prompt_and_full_history(any_spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1025, "c", "Bye")]
    rows += [(1, turn, "ab"[turn % 2], f"m{turn}") for turn in range(1, 1025)]
    renderings = get_renderings(
        render_speaker_perspectives(messages(any_spark, rows), BRACKET_TEMPLATE)
    )
    text, loss_texts = renderings[1, "c"]
    assert (
        text.startswith("<<system\nBe kind.>>")
        and text.count("<<user") == 1024
        and loss_texts == ["Bye>>"]
    )
    assert renderings == reference_renderings(rows)


def test_length_limited_examples_repeat_system_prompt(spark):
    rows = [
        (None, 0, "system", "Be kind."),
        *[(None, n, "a", f"m{n}") for n in (1, 2, 3)],
        (1, 0, "a", "x" * 99),
    ]
    examples_df = assemble_examples(
        render_speaker_perspectives(messages(spark, rows), BRACKET_TEMPLATE),
        part_chars=37,
    )
    prompt = "<<system\nBe kind.>>\n"
    assert [
        (*row, [row[-1][start:end] for start, end in spans])
        for *row, spans in collect_sorted_rows(examples_df)
    ] == [
        (None, "a", 0, f"{prompt}<<assistant\nm1>>\n", ["m1>>"]),
        (
            None,
            "a",
            1,
            f"{prompt}<<assistant\nm2>>\n<<assistant\nm3>>\n",
            ["m2>>", "m3>>"],
        ),
        (1, "a", 0, f"<<assistant\n{'x' * 99}>>\n", ["x" * 99 + ">>"]),
    ]


def test_plan_emits_one_loss_span_per_non_system_message(spark, medium_dir):
    renderings = get_renderings(plans.chat_perspectives(spark, medium_dir))
    loss_counts = Counter(
        (*key, message)
        for key, (_, loss_texts) in renderings.items()
        for message in loss_texts
    )
    non_system_rows = [
        row
        for row in read_parquet_rows(medium_dir, "conversations")
        if row["role"] != "system"
    ]
    assert loss_counts == Counter(
        (row["conv_id"], row["role"], f"{row['text']}<|im_end|>")
        for row in non_system_rows
    )


def test_shuffles_messages_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(turn % 5, turn, "a", "hello") for turn in range(100)]
    assert sorted(
        count_shuffled_rows(render_speaker_perspectives(messages(session, rows)))
    ) == [5, 100]


def test_handles_empty_input(spark):
    segments_df = render_speaker_perspectives(messages(spark, []))
    assert (
        collect_sorted_rows(segments_df)
        == collect_sorted_rows(assemble_examples(segments_df, 10))
        == []
    )
