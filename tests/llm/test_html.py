"""Test HTML block parsing, decision tree training and extraction from held-out pages. All pages are synthetic."""

from __future__ import annotations

import html
import math
import re
from itertools import pairwise

import numpy as np
import pytest

from netclock.llm import plans
from netclock.llm.html_blocks import parse_page
from netclock.llm.html_examples import generate_example_pages
from netclock.llm.html_features import FEATURE_NAMES, extract_block_features
from netclock.llm.html_text import (
    SplitNode,
    classify_blocks,
    extract_main_text,
    label_blocks,
    train_block_tree,
)
from netclock.sources.schemas import LONG, TEXT, build_schema
from tests.building import collect_sorted_rows, table
from tests.llm.texts import generate_prose, read_parquet_rows, with_extra_columns
from tests.llm.written_pages import create_sample_pages_df

BODY = [
    generate_prose(1, 40),
    "A short aside.",
    generate_prose(2, 25),
    generate_prose(3, 60),
]
PARAGRAPHS_HTML = "".join(f"<p>{text}</p>" for text in BODY)
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
BOILERPLATE_TEXT = generate_prose(4, 45)
LAYOUTS = [
    f"<header>{BOILERPLATE_TEXT}</header><nav>{MENU_HTML}</nav><main><article>{PARAGRAPHS_HTML}<aside>{BOILERPLATE_TEXT}</aside></article>"
    f"<section><h2>Replies</h2><p>{BOILERPLATE_TEXT}</p></section></main><footer>{BOILERPLATE_TEXT}</footer>",
    f'<body class="nav-open"><ul>{MENU_HTML}</ul><div id="content">{PARAGRAPHS_HTML}<div class="userComments">{BOILERPLATE_TEXT}</div>'
    f'</div><div class="x7">{BOILERPLATE_TEXT}</div><form><label>{BOILERPLATE_TEXT}</label><select><option>One</select></form>',
    f"<div><ul>{MENU_HTML}</ul></div><div>Sign in</div><div>{PARAGRAPHS_HTML}</div><ul>{MENU_HTML}</ul><div>&copy; Someone</div>",
    f'<div role="banner">{BOILERPLATE_TEXT}</div><div role="main">{PARAGRAPHS_HTML}<p hidden>{BOILERPLATE_TEXT}</p></div>',
    f'<form id="page"><div class="sidebar-left"><ul>{MENU_HTML}</ul><article>{PARAGRAPHS_HTML}</article></div></form>',
    f"<ul>{MENU_HTML}</ul><div><div>{PARAGRAPHS_HTML}</div><div><h3>1 response</h3><div><b>Kim</b><p>{BOILERPLATE_TEXT}</p></div></div>",
    f"<nav>{MENU_HTML}</nav>{PARAGRAPHS_HTML}<footer>{BOILERPLATE_TEXT}</footer>",
    f'<article>{PARAGRAPHS_HTML}<section id="comments"><p>{BOILERPLATE_TEXT}</p></section><article>{BOILERPLATE_TEXT}</article></article>',
    f"{MENU_HTML}<p>Sign in</p>{MENU_HTML}{PARAGRAPHS_HTML}{MENU_HTML}<p>&copy; Someone</p>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(label_blocks(generate_example_pages(spark)))


def pages(spark, rows):
    return table(
        spark,
        build_schema(page_id=LONG, html=TEXT, text=TEXT),
        [(n, *row) for n, row in enumerate(rows)],
    )


def extract_texts(spark, tree, html_pages) -> list[str]:
    result_df = extract_main_text(
        with_extra_columns(pages(spark, zip(html_pages))), tree
    )
    return [text for _, text in collect_sorted_rows(result_df, "page_id", "text")]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#233;&#x1F642; </p><p> </p>",
            ["a bc &lt; é🙂"],
        ),
        (
            '<script>x = "</p>"</script><style>p {}</style><!-- <p>no</p> --><title>t</title>one<br>two',
            ["one", "two"],
        ),
        ("<P><B>open<P>next</i></div><li>x<li>y", ["open", "next", "x", "y"]),
        (
            '<a title="a > b" href=x>in</a> 1 < 2 <![odd]> <![CDATA[no]]>end<a href="cut',
            ["in 1 < 2 end"],
        ),
        (
            '<div style="display: none">no</div><svg><text>no</text></svg><svg/>yes',
            ["yes"],
        ),
    ],
)
def test_parses_blocks_from_edge_case_markup(markup, texts):
    assert [block.text for block in parse_page(markup).blocks] == texts


def test_block_features_include_adjacent_blocks():
    features = extract_block_features(
        parse_page(
            '<p><a href="/">abc</a> d</p><article><h1>one two three</h1></article>'
        )
    )
    heading = dict(zip(FEATURE_NAMES, features[1]))
    assert (
        heading["words"],
        heading["link_density"],
        heading["heading_level"],
        heading["in_article"],
    ) == (3, 0, 1, 1)
    assert (
        heading["previous_words"],
        heading["previous_link_density"],
        heading["next_words"],
    ) == (2, 0.75, 0)


def test_tree_fits_training_labels(spark):
    rows = [
        (
            "<p>a b c d e f</p><p>a b</p><p>c d</p><p>g h i j k l</p><p>m n o p q r</p>",
            "a b\nc d",
        ),
        ("x", None),
    ]
    assert train_block_tree(label_blocks(pages(spark, rows))) == SplitNode(
        "words", 4.0, True, False
    )
    assert (
        train_block_tree(
            label_blocks(
                pages(spark, [("<p>x</p>", "x"), ("<p>x</p>", ""), (None, "")])
            )
        )
        is True
    )
    assert train_block_tree(label_blocks(pages(spark, []))) is True


def test_extracts_main_text_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == ["\n".join(BODY)] * len(LAYOUTS)


def test_keeps_article_text_despite_misleading_attributes_inline_elements_links_or_short_blocks(
    spark, tree
):
    first = BODY[0]
    last = BODY[-1]
    link_text = "the full report of the committee"
    cases = {
        f'<article><p>{first}</p><section id="side-effects"><h2 id="related-work">Related work</h2><p>{last}</p>': (
            f"{first}\nRelated work\n{last}"
        ),
        '<p>Its <span class="share-price comment">12 euro</span> price rose.</p>': "Its 12 euro price rose.",
        f'<p>{first}</p><p>See <a href="/x">{link_text}</a> here.</p><p>{last}': f"{first}\nSee {link_text} here.\n{last}",
        "<body><p>Hello world, this is a short page.</p></body>": "Hello world, this is a short page.",
        f"<ul>{MENU_HTML}</ul><div><h1>A title</h1><div>{PARAGRAPHS_HTML}</div></div>": "\n".join(
            ["A title", *BODY]
        ),
        f'<nav>{MENU_HTML}</nav><article><h1><a href="/">A title</a></h1>{PARAGRAPHS_HTML}': "\n".join(
            ["A title", *BODY]
        ),
        f"<nav>{MENU_HTML}</nav><article><ul><li>One<li>Two</ul><p>{first}</p>The end.": f"One\nTwo\n{first}\nThe end.",
        f"<nav>{MENU_HTML}</nav><article><p>Closed.</p></article><nav>{MENU_HTML}</nav>": "Closed.",
    }
    assert extract_texts(spark, tree, cases) == list(cases.values())


@pytest.mark.parametrize(
    "block", ["Not yet.", 'See <a href="/x">the full report of the committee</a> here.']
)
def test_block_classification_depends_on_adjacent_blocks(spark, tree, block):
    among_prose, among_links = (
        f"{PARAGRAPHS_HTML}{adjacent_html}<p>{block}</p>{adjacent_html}{PARAGRAPHS_HTML}"
        for adjacent_html in ("", MENU_HTML)
    )
    assert [
        text.count("\n") + 1
        for text in extract_texts(spark, tree, [among_prose, among_links])
    ] == [9, 8]


def test_precision_and_recall_on_held_out_pages(spark, tree):
    for held_out_df, min_scores in (
        (create_sample_pages_df(spark), (0.9, 0.98)),
        (generate_example_pages(spark, 300, seed=1), (0.98, 0.98)),
    ):
        features, labels = map(np.array, zip(*label_blocks(held_out_df).collect()))
        predictions = classify_blocks(tree, features)
        assert (
            labels[predictions].mean() > min_scores[0]
            and predictions[labels].mean() > min_scores[1]
        )


def test_splits_match_exhaustive_threshold_search(spark):
    def reference_tree(rows: list[tuple], depth: int):
        labels = [label for _, label in rows]
        if not depth or len(set(labels)) == 1:
            return 2 * sum(labels) >= len(labels)
        splits = []
        for feature_index in range(len(FEATURE_NAMES)):
            for low, high in pairwise(
                sorted({values[feature_index] for values, _ in rows})
            ):
                branches = [
                    [row for row in rows if (row[0][feature_index] > low) == above]
                    for above in (False, True)
                ]
                label_probs = [
                    sum(other == label for _, other in branch) / len(branch)
                    for branch in branches
                    for _, label in branch
                ]
                splits.append(
                    (
                        round(-sum(map(math.log2, label_probs)), 9),
                        feature_index,
                        (low + high) / 2,
                        branches,
                    )
                )
        _, feature_index, threshold, branches = min(splits)
        return SplitNode(
            FEATURE_NAMES[feature_index],
            threshold,
            *[reference_tree(branch, depth - 1) for branch in branches],
        )

    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (80, len(FEATURE_NAMES))).astype(float)
    rows = list(
        zip(
            features.tolist(),
            (features[:, 2] + features[:, 5] > rng.integers(2, 9, 80)).tolist(),
        )
    )
    blocks_df = spark.createDataFrame(
        rows, "features array<double>, is_content boolean"
    )
    assert train_block_tree(blocks_df, max_depth=3, min_gain=0) == reference_tree(
        rows, 3
    )
    assert isinstance(train_block_tree(blocks_df, min_gain=40), bool)


def test_handles_edge_case_long_and_duplicate_pages(spark, tree):
    nested_html = "<article>" + "<div><span>" * 20_000 + "deep"
    long_html = "<article>" + "<p>again</p>" * 30_000
    html_pages = [
        None,
        "",
        "<",
        f"<nav>{MENU_HTML}</nav><article></article><footer>{BOILERPLATE_TEXT}",
        nested_html,
        nested_html,
        long_html,
    ]
    assert extract_texts(spark, tree, html_pages) == [
        "",
        "",
        "<",
        "",
        "deep",
        "deep",
        "\n".join(["again"] * 30_000),
    ]
    assert extract_texts(spark, tree, []) == []


def test_plan_extracts_article_text(spark, medium_dir):
    rows_by_page_id = {
        row.page_id: row for row in plans.page_texts(spark, medium_dir).collect()
    }
    is_correct = []
    for page in read_parquet_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        is_correct.append(
            rows_by_page_id.pop(page["page_id"])
            == (page["page_id"], page["url"], text, len(text))
        )
    assert not rows_by_page_id and np.all(is_correct)
