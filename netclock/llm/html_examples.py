"""A small labelled dataset for training the block classifier, for users without training data of their own.

The pages are synthetic. Each is assembled from typical web page components using common markup patterns. The
classifier uses word counts rather than the words themselves, so the words are numeric placeholders.
"""

from __future__ import annotations

import random
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def generate_example_pages(
    spark: SparkSession, page_count: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate ``page_count`` pages with their ``html`` and main ``text``. The output is deterministic per ``seed``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_PageBuilder(rng).as_row() for _ in range(page_count)])
    ).coalesce(1)


def _render_element(tag: str, *children: str) -> str:
    return f"<{tag}>{''.join(children)}</{tag}>" if tag else "".join(children)


def _render_link(text: str) -> str:
    return f'<a href="/">{text}</a>'


class _PageBuilder:
    """Builds one random page. Each component method returns its markup and appends any main text to ``lines``."""

    def __init__(self, rng: random.Random):
        self.rng, self.word_nos = rng, count()
        self.lines: list[str] = []

    def as_row(self) -> dict[str, str]:
        wrapper_tag = self.rng.choice(
            ["article", "article", "main", "div", "div", "td", "", ""]
        )
        if self.sometimes(0.1):
            parts = [
                _render_element(
                    wrapper_tag,
                    _render_element(self.rng.choice(["p", ""]), self.content(1, 30)),
                )
            ]
        elif self.sometimes(0.04):
            parts = [self.menu(), self.teasers(), self.footer()]
        elif self.sometimes(0.2):
            parts = [self.story(wrapper_tag)]
        else:
            trailing_parts = [
                render()
                for render in (self.menu, self.teasers, self.replies, self.sidebar)
                if self.sometimes(0.25)
            ]
            parts = [
                self.top(),
                self.story(wrapper_tag),
                *trailing_parts,
                self.footer(),
            ]
        return {"html": _render_element("body", *parts), "text": "\n".join(self.lines)}

    def sometimes(self, probability: float) -> bool:
        return self.rng.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self.rng.random())
        return " ".join(f"{next(self.word_nos):04d}" for _ in range(num_words))

    def content(self, min_words: int, max_words: int) -> str:
        self.lines.append(self.words(min_words, max_words))
        return self.lines[-1]

    def content_with_link(self, max_context_words: int) -> str:
        before = self.words(1, max_context_words)
        link_text = self.words(1, 9)
        after = self.words(1, max_context_words)
        self.lines.append(f"{before} {link_text} {after}")
        return f"{before} {_render_link(link_text)} {after}"

    def story(self, wrapper_tag: str) -> str:
        # Very short or multi-section articles are only identifiable as main content inside a semantic element.
        is_semantic = wrapper_tag in ("article", "main")
        is_short = is_semantic and self.sometimes(0.4)
        title = (
            self.heading(self.rng.choice(["h1"] * 3 + ["h2"]), 20, is_semantic)
            if self.sometimes(0.6)
            else ""
        )
        body = (
            self.chapter(self.rng.randint(0, 2), 15)
            if is_short
            else self.chapter(self.rng.randint(3, 7), 200)
        )
        if is_semantic and self.sometimes(0.3):
            second_section = self.heading("h2", 9, is_semantic) + self.chapter(
                self.rng.randint(1, 3), 60
            )
            body = _render_element("div", body) + _render_element(
                self.rng.choice(["div", "section"]), second_section
            )
        elif title.startswith("<h1>") and self.sometimes(0.3):
            body = _render_element("div", body)
        return _render_element(
            wrapper_tag,
            title,
            self.insertion("p") if is_semantic and self.sometimes(0.3) else "",
            body,
        )

    def heading(self, tag: str, max_words: int, may_link: bool) -> str:
        text = self.content(1, max_words)
        return _render_element(
            tag, _render_link(text) if may_link and self.sometimes(0.2) else text
        )

    def chapter(self, num_paragraphs: int, max_words: int) -> str:
        tag = self.rng.choice(["p"] * 4 + ["div"])
        parts = []
        for i in range(num_paragraphs):
            if i and max_words > 20 and self.sometimes(0.5):
                parts.append(
                    _render_element(tag, self.content_with_link(2))
                    if self.sometimes(0.3)
                    else self.insertion(tag)
                )
            # Alternate between longer paragraphs and paragraphs of any length.
            min_words = (
                1 if i % 2 or (i == 0 and self.sometimes(0.2)) else 1 + max_words // 10
            )
            text = (
                self.content_with_link(max_words // 3)
                if self.sometimes(0.1)
                else self.content(min_words, max_words)
            )
            parts.append(_render_element(tag, text))
        if tag == "p" and max_words > 20 and self.sometimes(0.3):
            parts += [self.insertion(tag), self.menu() * self.sometimes(0.5)]
        return "".join(parts)

    def insertion(self, tag: str) -> str:
        """Render a random element to insert between paragraphs. The last three options are boilerplate."""
        item_range = range(self.rng.randint(2, 4))
        return self.rng.choice(
            [
                lambda: self.heading(self.rng.choice(["h2", "h3"]), 9, may_link=False),
                lambda: _render_element(
                    "ul",
                    *[_render_element("li", self.content(1, 20)) for _ in item_range],
                ),
                lambda: _render_element(
                    "table",
                    _render_element(
                        "tr",
                        *[
                            _render_element("td", self.content(1, 4))
                            for _ in item_range
                        ],
                    ),
                ),
                lambda: _render_element(
                    self.rng.choice(["blockquote", "pre"]), self.content(2, 40)
                ),
                lambda: _render_element(tag, _render_link(self.words(1, 12))),
                lambda: _render_element("div", self.words(2, 30)) if tag == "p" else "",
                self.menu,
            ]
        )()

    def top(self) -> str:
        site_name = _render_element(
            self.rng.choice(["h1", "div"]),
            self.rng.choice([_render_link, str])(self.words(1, 4)),
        )
        header = _render_element(
            self.rng.choice(["header", "div"]),
            site_name,
            _render_element("p", self.words(2, 12)),
        )
        labelled_menu = (
            _render_element(self.rng.choice(["p", "div"]), self.words(1, 8))
            + self.menu()
        )
        parts = (
            (self.notice(), 0.25),
            (header, 0.3),
            (self.menu(), 0.9),
            (labelled_menu, 0.3),
            (self.notice(), 0.5),
        )
        return "".join(
            part for part, probability in parts if self.sometimes(probability)
        )

    def menu(self) -> str:
        links = [_render_link(self.words(1, 3)) for _ in range(self.rng.randint(2, 5))]
        if self.sometimes(0.25):
            return _render_element(self.rng.choice(["p", "div"]), " | ".join(links))
        wrapper_tag, item_tag = self.rng.choice(
            [("nav", "li"), ("ul", "li"), ("div", "div"), ("", "p")]
        )
        return _render_element(
            wrapper_tag, *[_render_element(item_tag, link) for link in links]
        )

    def notice(self) -> str:
        """Render an ad or site notice, optionally with a call-to-action link."""
        text = self.words(1, 50)
        action_link = _render_link(self.words(1, 3))
        paragraphs = _render_element("p", text) + _render_element("p", action_link)
        return _render_element(
            "div",
            self.rng.choice([text, text, text, f"{text} {action_link}", paragraphs]),
        )

    def teasers(self) -> str:
        has_dates = self.sometimes(0.5)
        items = [
            _render_link(self.words(4, 14)) + f" {self.words(1, 2)}" * has_dates
            for _ in range(self.rng.randint(2, 4))
        ]
        parts = _render_element("h3", self.words(1, 3)), _render_element(
            "ul", *[_render_element("li", item) for item in items]
        )
        return _render_element(self.rng.choice(["div", ""]), *parts)

    def replies(self) -> str:
        def render_reply() -> str:
            return _render_element(
                "div",
                _render_element("b", self.words(1, 4)),
                _render_element("p", self.words(2, 50)),
            )

        heading = _render_element(self.rng.choice(["h2", "h3"]), self.words(1, 3))
        return _render_element(
            "div", heading, *[render_reply() for _ in range(self.rng.randint(1, 3))]
        )

    def sidebar(self) -> str:
        return _render_element(
            "div",
            _render_element("h3", self.words(1, 4)),
            _render_element("p", self.words(5, 40)),
            self.menu(),
        )

    def footer(self) -> str:
        legal_text = self.words(2, 30)
        unwrapped_footer = self.menu() + _render_element("p", self.words(2, 10))
        return self.rng.choice(
            [
                _render_element("footer", legal_text),
                _render_element("div", legal_text),
                unwrapped_footer,
                "",
            ]
        )
