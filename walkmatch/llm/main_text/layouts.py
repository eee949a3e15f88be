"""Generate labelled synthetic pages for training when no annotated crawl is available.

Pages are assembled at random from common site components, so their main text is known. Each
component is marked by a semantic tag, by an attribute, or not at all, so the decision trees learn
from density and position as well as from names. The words are filler: no feature depends on them.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from walkmatch.llm.main_text.dom import HINT_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PAGES_PER_TASK = 250


class _PageGenerator:
    """Generates one HTML page and records its main text lines as the label."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.lines: list[str] = []
        self.semantic = self.random.choice([0, 0.6, 1, 1])
        self.named = self.random.choice([0, 0.8, 1, 1, 1])
        self.wordiness = self.random.choice([1, 4, 15, 40, 40, 90])
        self.linked = self.random.choice([0, 0, 0.05, 0.3])
        self.clutter = self.random.choice([0, 0.4, 1, 1, 1, 1])
        self.flat = self.maybe(0.1 if self.clutter else 0.5)

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.random.randint(min_count, max_count))
        )

    def words(self, mean_words: float) -> str:
        count = 1 + int(self.random.expovariate(1 / mean_words))
        bit_widths = self.random.choices([12, 20, 24, 32], k=count)
        return " ".join(f"{self.random.getrandbits(width):x}" for width in bit_widths)

    def link(self, mean_words: float = 1) -> str:
        return f'<a href="#">{self.words(mean_words)}</a>'

    def links(self, mean_words: float = 1) -> str:
        if self.maybe(0.7):
            return f"<ul>{self.some(lambda: f'<li>{self.link(mean_words)}</li>', 1, 8)}</ul>"
        return self.some(lambda: f"{self.link(mean_words)} | ", 2, 7)

    def name(self, role: str) -> str:
        class_name = self.random.choice(HINT_WORDS[role].split())
        # If the article has no wrapper element, boilerplate prose needs a class attribute to be
        # distinguishable from it.
        is_required = self.flat and role not in ("content", "menu", "social", "footer")
        return f' class="{class_name}"' if is_required or self.maybe(self.named) else ""

    def box(self, role: str, inner: str) -> str:
        tag = (
            _SEMANTIC_TAGS.get(role, "section") if self.maybe(self.semantic) else "div"
        )
        if self.maybe(0.15):
            inner = f"<div{self.name('content')}>{inner}</div>"
        class_attr = (
            ""
            if tag in _SEMANTIC_TAGS.values() and self.maybe(0.7)
            else self.name(role)
        )
        class_attr = (
            class_attr.replace('="', '="post-') if self.maybe(0.1) else class_attr
        )
        tag = "div" if tag == "section" and self.maybe(0.7) else tag
        return f"<{tag}{class_attr}>{inner}</{tag}>"

    def blurb(self) -> str:
        mean_words = self.random.choice([8, 15, 40])
        if self.maybe(0.5):
            return self.words(mean_words) + self.some(self.link, 0, 1)
        return self.some(lambda: f"<p>{self.words(mean_words)}</p>", 1, 2) + self.some(
            self.link, 0, 1
        )

    def teaser(self) -> str:
        return f"<article><h3>{self.link(5)}</h3><p>{self.words(15)}</p></article>"

    def comment(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        author = self.some(lambda: f"<div>{self.link()} {self.words(2)}</div>", 0, 1)
        class_attr = self.name("comment") if self.maybe(0.6) else ""
        return f"<{tag}{class_attr}>{author}<p>{self.words(self.wordiness)}</p></{tag}>"

    def part(self, role: str) -> str:
        """Generate a boilerplate component for the given role."""
        heading = self.some(lambda: f"<h3>{self.words(2)}</h3>", 0, 1)
        if role in ("menu", "social"):
            inner = self.links()
        elif role == "header":
            tag = self.random.choice(["h1", "div", "p", "h2"])
            inner = (
                f"<{tag}>{self.link(2) if self.maybe(0.5) else self.words(3)}</{tag}>"
            )
            inner += self.some(self.blurb, 0, 1) + self.some(
                lambda: self.part("menu"), 0, 1
            )
        elif role == "sidebar" and self.maybe(0.25):
            inner = heading + self.some(self.teaser, 1, 4)
        elif role in ("sidebar", "footer"):
            fragments = [self.blurb(), self.links(4), self.part("advert")]
            fragments += [f"&copy; {self.words(8)}"] * 3 if role == "footer" else []
            inner = heading + "".join(
                self.random.sample(fragments, self.random.randint(1, 2))
            )
        elif role == "form":
            inner = f"{self.blurb()}<label>{self.words(2)}</label><input><button>Go</button>"
        elif role == "comment":
            inner = heading + self.some(self.comment, 1, 8) + self.parts(0.3, "form")
        else:
            inner = self.blurb() + "<button>OK</button>" * (
                role == "notice" and self.maybe(0.5)
            )
        return self.box(role, inner)

    def parts(self, probability: float, *roles: str) -> str:
        return "".join(
            self.part(role) for role in roles if self.maybe(probability * self.clutter)
        )

    def line(self, mean_words: float) -> str:
        """Append a line to the main text and return its HTML."""
        if self.maybe(0.75):
            self.lines.append("© " * self.maybe(0.03) + self.words(mean_words))
            if self.maybe(self.linked):
                return f'<a href="#">{self.lines[-1]}</a>'
            return self.lines[-1] if self.maybe(0.85) else f"<b>{self.lines[-1]}</b>"
        prefix = self.words(mean_words / 2)
        inner = self.words(2)
        suffix = self.words(mean_words / 2)
        if self.maybe(0.1) and (class_attr := self.name("advert")):
            self.lines.append(f"{prefix} {suffix}")
            return f"{prefix} <span{class_attr}>{inner}</span> {suffix}"
        self.lines.append(f"{prefix} {inner} {suffix}")
        tag = self.random.choice(["a", "a", "em", "span"])
        return f"{prefix} <{tag}>{inner}</{tag}> {suffix}"

    def block(self, tag: str, mean_words: float) -> str:
        return f"<{tag}>{self.line(mean_words)}</{tag}>"

    def passage(self, style: str) -> str:
        """Generate one element of the article body, which may be embedded boilerplate."""
        kinds = ["text", "heading", "list", "quote", "table", "section", "inset"]
        kind = self.random.choices(kinds, [30, 2, 2, 2, 1, 1, 4])[0]
        if kind == "heading":
            return self.block("h2", 4)
        if kind == "list":
            return f"<ul>{self.some(lambda: self.block('li', self.wordiness / 3), 1, 5)}</ul>"
        if kind == "quote":
            outer_tag, inner_tag = self.random.choice(
                [("blockquote", "p"), ("figure", "figcaption")]
            )
            return f"<{outer_tag}>{self.block(inner_tag, self.wordiness / 2)}</{outer_tag}>"
        if kind == "table":
            rows = self.some(
                lambda: f"<tr>{self.some(lambda: self.block('td', 3), 1, 3)}</tr>", 1, 3
            )
            return f"<table>{rows}</table>"
        if kind == "section":
            tag = self.random.choice(["section", "div"])
            return f"<{tag}>{self.some(lambda: self.passage(style), 1, 4)}</{tag}>"
        if kind == "inset" and self.named == 1:
            return self.part(
                self.random.choice(["advert", "form", "notice", "sidebar", "social"])
            )
        if style == "br":
            return f"{self.line(self.wordiness)}<br>"
        if style == "section":
            return f"<section>{self.block('p', self.wordiness)}</section>"
        return self.block(style, self.wordiness)

    def article(self) -> str:
        has_title = self.maybe(0.9 if self.clutter else 0.4)
        inner = (
            self.block(self.random.choice(["h1"] * 5 + ["h2"]), 7) if has_title else ""
        )
        if inner and self.maybe(0.15):
            inner = self.box("header", inner)
        style = self.random.choice(["p"] * 6 + ["div", "br", "section"])
        body = self.some(
            lambda: self.passage(style), 1, self.random.choice([1, 3, 6, 12, 12, 70])
        )
        inner += f"<div{self.name('content')}>{body}</div>" if self.maybe(0.3) else body
        if self.named == 1:
            inner = (
                self.parts(0.1, "menu")
                + inner
                + self.parts(0.15, "social", "footer", "comment")
            )
        if self.flat:
            return inner
        if self.maybe(self.semantic):
            tag = self.random.choice(["article", "article", "main"])
            return f"<{tag}>{inner}</{tag}>"
        return f"<div{self.name('content') if self.maybe(0.8) else ''}>{inner}</div>"

    def page(self) -> str:
        main_column = self.parts(0.25, "menu", "advert", "notice") + self.article()
        main_column += self.parts(
            0.25, "social", "advert", "sidebar", "comment", "form"
        )
        if self.maybe(0.4):
            tag = "main" if self.maybe(self.semantic) else "div"
            main_column = f"<{tag}{self.name('content')}>{main_column}</{tag}>"
        columns = [self.parts(0.2, "sidebar"), main_column, self.parts(0.4, "sidebar")]
        if self.maybe(0.1):
            columns = [f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"]
        elif self.maybe(0.3):
            class_attr = self.name("sidebar" if self.maybe(0.2) else "content")
            columns = [f"<div{class_attr}>{''.join(columns)}</div>"]
        top = self.parts(0.25, "notice") + self.parts(0.6, "header", "menu")
        bottom = self.parts(0.85, "footer") + self.parts(0.2, "notice")
        body = "".join([top, self.parts(0.2, "advert", "form"), *columns, bottom])
        if self.maybe(0.3):
            tag = "form" if self.maybe(0.1) else "div"
            body = f"<{tag}>{body}</{tag}>"
        if self.maybe(0.05 if self.clutter else 0.4):
            return body
        return f"<html><head><title>{self.words(5)}</title></head><body>{body}</body></html>"


def generate_page(seed: int) -> dict[str, str]:
    """Return the ``html`` and main ``text`` of the page generated from ``seed``."""
    generator = _PageGenerator(seed)
    return {"html": generator.page(), "text": "\n".join(generator.lines)}


def generate_synthetic_pages(spark: SparkSession, count: int = 2500) -> DataFrame:
    """Return a deterministic DataFrame of ``count`` pages with columns ``html, text``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [generate_page(seed) for seed in batch["id"].to_pylist()]
            )

    seeds_df = spark.range(count, numPartitions=count // _PAGES_PER_TASK + 1)
    return seeds_df.mapInArrow(generate_batches, "html string, text string")
