"""Tests for main text extraction. All pages and reader comments here are synthetic."""

import html
import random
import re
from itertools import product

import pytest

from tests.llm.corpus import (
    collect_ordered_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.brute_force import load
from walkmatch.errors import InputError
from walkmatch.llm.main_text.extractor import MainTextExtractor, decode
from walkmatch.llm.main_text.layouts import generate_page, generate_synthetic_pages
from walkmatch.llm.model_files import load_model, save_model

MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul>'

# Four site layouts. Each {} is a placeholder for boilerplate that is not part of the article.
SITE_TEMPLATES = [
    """<header><h1>The Site</h1><nav>{menu}</nav></header><div id="cookie-banner"><p>{}</p>
       <button>Accept</button></div><main><article>{title}{first}<aside>{}</aside>
       <div class="ad-slot">{}</div>{rest}</article><section id="comments"><h2>Comments</h2>
       <article class="comment"><p>{}</p></article></section></main><footer><p>{}</p></footer>""",
    """<div class="page has-sidebar"><div id="topNav">{menu}</div><div class="post-body">{title}
       {first}{rest}<div class="share-buttons"><a href="#">Share</a></div></div>
       <div class="sidebar"><p>{}</p><p>{}</p></div><form><label>{}</label><input></form>
       <div class="comment-list"><div class="content"><p>{}</p></div></div></div>
       <div class="site-footer">{}</div>""",
    """<table><tr><td>{menu}<td>{title}{first}{rest}<td>{menu}</table>
       <center>&copy; Site</center>""",
    """<div class="c1">{menu}</div><div class="c2"><div class="c3">{title}{first}{rest}</div>
       <div class="c4"><h3>More</h3>{menu}</div></div><div class="c5">&copy; Site {menu}</div>""",
]


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "trees.json")
    save_model(spark, MainTextExtractor.fit(generate_synthetic_pages(spark)), path)
    extractor = load_model(spark, MainTextExtractor, path)

    def extract_texts(pages: list) -> list[str]:
        pages_df = with_conflicting_columns(
            documents(spark, pages).withColumnRenamed("text", "html"), "text"
        )
        return collect_ordered_by_id(extractor.extract(pages_df), "text")

    return extract_texts


def test_extracts_exact_article_text_from_sample_pages(extract, sample_dir):
    pages = [row["html"] for row in load(sample_dir, "pages")]
    for page, text in zip(pages, extract(pages), strict=True):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert text == "\n".join(filter(None, lines))


def test_generalizes_to_unseen_layouts(extract):
    held_out = [generate_page(seed) for seed in range(10_000, 10_300)]
    actual = extract([page["html"] for page in held_out])
    assert sum(
        text == page["text"] for text, page in zip(actual, held_out)
    ) > 0.93 * len(actual)

    rng, pages, expected = random.Random(1), [], []
    for template, num_paragraphs in product(SITE_TEMPLATES, (2, 5, 30)):
        lines = [
            generate_text(rng, 6),
            *(generate_text(rng, rng.randint(10, 80)) for _ in range(num_paragraphs)),
        ]
        title, first, *rest = f"<h1>{lines[0]}</h1>", *(
            f"<p>{line}</p>" for line in lines[1:]
        )
        boilerplate = [generate_text(rng, rng.randint(5, 60)) for _ in range(5)]
        body = template.format(
            *boilerplate, menu=MENU_HTML, title=title, first=first, rest="".join(rest)
        )
        pages.append(f"<html><body>{body}</body></html>")
        expected.append("\n".join(lines))
    assert extract(pages) == expected


def test_parses_markup_like_a_browser(extract):
    page = """<html><head><title>No</title><script>x = "</p><p>no"</script><body><article>
        <H1>Fish &amp; chips&#33;</H1><p>One  <b>bo<i>ld</b>\n word<p><![bogus]>A&nbsp;&lt;b&gt;
        <!-- no --> tag<span hidden>no</span><style>p {}</style><br>next line</div></p>
        <ul><li>first item<li>second item</ul><p>Cut off in a tag <a href="/x"""
    lines = [
        "Fish & chips!",
        "One bold word",
        "A <b> tag",
        "next line",
        "first item",
        "second item",
    ]
    page = page.replace("&#33;", f"&#{'0' * 5000}33;")
    assert extract([page]) == ["\n".join([*lines, "Cut off in a tag"])]


def test_handles_empty_deeply_nested_long_and_duplicate_pages(extract):
    line = generate_text(random.Random(2), 40)
    long_page = f"<body><article>{f'<p>{line}' * 20_000}</article>"
    nested_page = (
        f"<body><article><h1>Title</h1>{'<div>' * 5000}<p>{line}</p><p>{line}</p>"
    )
    pages = [
        None,
        "",
        "<",
        f"<body><nav>{MENU_HTML}</nav>",
        line,
        nested_page,
        long_page,
        long_page,
    ]
    actual = extract(pages)
    assert actual[:2] + actual[3:6] == ["", "", "", line, f"Title\n{line}\n{line}"]
    assert actual[6] == actual[7] == "\n".join([line] * 20_000)
    assert extract([]) == []


def test_decode_finds_highest_scoring_consistent_labeling():
    rng = random.Random(3)
    for _ in range(100):
        parents = [rng.randrange(node_index + 1) for node_index in range(8)]
        log_odds = [rng.uniform(-3, 3) for _ in parents]
        candidates = product((False, True), repeat=8)
        consistent = [
            c
            for c in candidates
            if all(c[parent] >= label for label, parent in zip(c, parents))
        ]
        best = max(
            consistent,
            key=lambda labels: sum(
                score for score, is_content in zip(log_odds, labels) if is_content
            ),
        )
        assert decode(parents, log_odds) == list(best)


def test_fit_rejects_empty_input_and_respects_tree_count(spark):
    with pytest.raises(InputError):
        MainTextExtractor.fit(generate_synthetic_pages(spark, 0))
    assert (
        len(
            MainTextExtractor.fit(
                generate_synthetic_pages(spark, 9), max_nodes=50, trees=3
            ).trees
        )
        == 3
    )
