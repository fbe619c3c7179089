"""Tests for main text extraction across different HTML page layouts."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from plumbline.llm.html_blocks import parse_blocks
from plumbline.llm.main_text import extract, extract_main_text
from plumbline.llm.path_ratios import BlockRatios, path_of, compute_ratios_by
from tests.llm import plain
from tests.support.compare import assert_rows_equal


def make_sentences(seed: int, count: int) -> str:
    return " ".join(
        f"{plain.generate_text(100 * seed + n, 6)}, {plain.generate_text(n, 5)}."
        for n in range(count)
    )


FIRST, SECOND, THIRD, OTHER = (make_sentences(seed, 3) for seed in range(1, 5))
ARTICLE_HTML = (
    f"<p>{FIRST}</p><h2>Part two</h2><p>{SECOND}<ul><li>one<li>two</ul><p>{THIRD}</p>"
)
ARTICLE_BLOCKS = [FIRST, "Part two", SECOND, "one", "two", THIRD]
LINKS = "".join(
    f"<li><a href='/{n}'>{make_sentences(n, 1)}</a></li>" for n in range(20)
)
COMMENTS_HTML = "".join(
    f"<div class=c{n}><b>Reader</b><p>{make_sentences(n, 2)}</p></div>"
    for n in range(8)
)
PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1><p>{OTHER}</header><nav>{LINKS}</nav><main><article>"
        f"<header><h1><a href=/>Title</a></h1></header>{ARTICLE_HTML}<aside>{OTHER}</aside>"
        f"<section id=comments>{COMMENTS_HTML * 5}</section></article></main><footer>{OTHER}</footer>"
    ),
    "telling class names": (
        f"<div class='cookie-notice'>{OTHER}</div><div class=post><h1>Title</h1>{ARTICLE_HTML}"
        f"<div class=adSlot>{OTHER}</div><form><p>{OTHER}</form></div><div id=sidebar>{OTHER}</div>"
    ),
    "meaningless class names": (
        f"<div class=x><ul>{LINKS}</ul></div><div class=y><h1>Title</h1><div class=z>{ARTICLE_HTML}</div>"
        f"</div><div class=w>{COMMENTS_HTML}</div><div class=v><p>{OTHER}</div>"
    ),
    "a layout table": (
        f"<table><tr><td>{LINKS}<td class=m><h1>Title</h1>{ARTICLE_HTML}<tr><td>{OTHER}</table>"
    ),
    "a form around everything": (
        f"<form><div class=menu>{LINKS}</div><div><h1>Title</h1>{ARTICLE_HTML}</div></form>"
    ),
    "misleading wrappers": (
        f"<div class=ad-wrapper><main><div class='post has-comments'><h1>Title</h1>{ARTICLE_HTML}</div>"
        f"</main></div><div>{OTHER}</div>"
    ),
    "no class names": (
        f"<div>{LINKS}</div><div><h1>Title</h1>{ARTICLE_HTML}</div><div><p>{OTHER}</div><div>© Site</div>"
    ),
    "a table without class names": (
        f"<table><tr><td><a href=/>Home</a><td><h1>Title</h1>{ARTICLE_HTML}<td>{OTHER}<tr><td>© Site"
    ),
    "comments under a heading": (
        f"<article><h1>Title</h1>{ARTICLE_HTML}<section><h3>Comments (8)</h3>{COMMENTS_HTML}</section></article>"
    ),
    "an article labelled like furniture": (
        f"<article class='post tag-social'><h1>Title</h1>{ARTICLE_HTML}</article><div>{OTHER}</div>"
    ),
    "a page labelled like furniture": (
        f"<div class='page sidebar-left'><div><h1>Title</h1>{ARTICLE_HTML}</div></div><div>{OTHER}</div>"
    ),
    "adverts and links inside the article": (
        f"<article><h1>Title</h1><ins class=adsbygoogle>Buy</ins>{ARTICLE_HTML}<p><a href=a>Share</a> "
        f"<a href=b>Print</a></p><div><h3>Read on</h3><ul>{LINKS}</ul></div></article>"
    ),
    "custom elements": f"<cookie-banner>{OTHER}</cookie-banner><h1><x-y>Ti</x-y>tle</h1>{ARTICLE_HTML}",
    "a wrapper per paragraph": (
        f"<div><h1>Title</h1><div><p>{FIRST}</div><h2>Part two</h2><div><p>{SECOND}</div>"
        f"<ul><li>one<li>two</ul><div><p>{THIRD}</div></div><div><p>{OTHER}</div>"
    ),
    "named sections": (
        f"<div><h1>Title</h1><section id=a><p>{FIRST}</section><section id=b><h2>Part two</h2>"
        f"<p>{SECOND}<div><table><tr><td>one<td>two</table></div><p>{THIRD}</section></div>"
    ),
    "headline, lead and body apart": (
        f"<div><div class=a><h1>Title</h1></div><div class=b>{FIRST}</div><div class=c>"
        f"{ARTICLE_HTML.partition('</p>')[2]}</div><div class=d>{OTHER}</div></div>"
    ),
    "no wrapper": f"<body class=has-sidebar><div>{LINKS}</div><h1>Title</h1>{ARTICLE_HTML}<div>© Site",
}


@pytest.mark.parametrize("make", PAGES)
def test_extracts_article_from_each_layout(make):
    assert extract_main_text(PAGES[make]).split("\n\n") == ["Title", *ARTICLE_BLOCKS]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp; <b>b</b>c\n\t&#x1F600;<br>d &lt;p&gt; </p>",
            "a &amp; bc 😀 d <p>",
        ),
        (
            "<title>t</title><script>'<p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p>1 < 2",
            "1 < 2",
        ),
        (
            "<p title='a>b'>x<span hidden><span>y</span>z</span><button>Buy</button>!",
            "x!",
        ),
        ("<div><p><b>open<p>ended</i></div></div></p>", "open\n\nended"),
        ("<p>cut<a href='", "cut"),
        ("no markup", "no markup"),
        ("a<br>b<br> <br/><br>c", "a b\n\nc"),
        ("<article>Hi</article><div>All rights reserved, now and ever.</div>", "Hi"),
        ("<main>Hi</main><div>All rights reserved, now and ever.</div>", "Hi"),
        (
            "<div id=content>Just a line</div><div>All rights reserved.</div>",
            "Just a line",
        ),
        ("<nav>Home</nav><footer>All rights reserved.</footer>", ""),
        ("<div class=a>one</div><div class=b>two</div>", "one\n\ntwo"),
    ],
)
def test_handles_valid_and_malformed_html(html, text):
    assert extract_main_text(html) == text


def make_paragraphs(count: int, seed: int = 10) -> tuple[str, list[str]]:
    texts = [make_sentences(seed + n, 2) for n in range(count)]
    return "".join(f"<p>{text}</p>" for text in texts), texts


def test_ratios_are_aggregated_by_tag_path():
    page = "<div><p>a, b.<p>c <a href=x>d</a></div><div id=x><p>e!</div><div class=y><p>f</div><p>g"
    path_stats = compute_ratios_by(path_of, parse_blocks(page)).values()
    totals = [
        (stats.blocks, stats.length, stats.punctuation, len(stats.holders))
        for stats in path_stats
    ]
    assert totals == [(3, 9, 3, 2), (1, 1, 0, 1), (1, 1, 0, 1)]


def test_ratios_identify_article_and_override_markup_hints(monkeypatch):
    html, texts = make_paragraphs(20)
    keywords = "".join(f"<p>{plain.generate_text(n, 26)}</p>" for n in range(20))
    teasers = "".join(
        f"<div><p>{make_sentences(n, 3)}</p></div>" for n in range(50, 90)
    )
    distractors = [
        f"<div class=a>{keywords}</div>",
        f"<div class=a>{teasers}</div>",
        f"<article><h1>Teaser</h1><p>{OTHER}</article>",
    ]
    pages = [f"{distractor}<div class=b>{html}</div>" for distractor in distractors]
    assert all(extract_main_text(page).split("\n\n") == texts for page in pages)
    monkeypatch.setattr(BlockRatios, "fused", 1000)
    assert not any(
        extract_main_text(page).split("\n\n") == texts for page in pages[::2]
    )


@pytest.mark.parametrize("outer", ["article", "div"])
@pytest.mark.parametrize(
    "name",
    [
        "discussion",
        "related-work",
        "side-effects",
        "social-impact",
        "market-share",
        "menu",
    ],
)
def test_keeps_dense_text_with_boilerplate_like_id_or_class(name, outer):
    html, texts = make_paragraphs(4)
    for tag, attribute in (("section", "id"), ("div", "class")):
        section = f"<{tag} {attribute}={name}><h2>More</h2>{html}</{tag}>"
        page = f"<{outer}><h1>Title</h1>{ARTICLE_HTML}{section}</{outer}><p>© Site"
        assert extract_main_text(page).split("\n\n") == [
            "Title",
            *ARTICLE_BLOCKS,
            "More",
            *texts,
        ]


@pytest.mark.parametrize("count", [1, 2, 4, 5, 29])
@pytest.mark.parametrize(
    "page",
    [
        "<form><div class=menu>{links}</div><div><h2>Title</h2>{text}</div></form>",
        "<article class='post tag-cookies'><h2>Title</h2>{text}</article>",
        "<div><h1>Site</h1><article class='post category-social'><h2>Title</h2>{text}</article>"
        "<div>Powered by a blog engine.</div></div>",
        "<div><h1>Title</h1><div class=builder-widget-container>{text}</div></div>",
        "<article><h1>Title</h1>{text}<h3>3 Comments</h3><ol class=commentlist>{items}</article>",
        "<article><h1>Title</h1>{text}<h3>Comments</h3><ol>{items}</ol></article>",
        "<div><h1>Title</h1>{text}</div><div id=comments>{long}</div>",
        "<div class=sidebar>{longer}</div><div><h1>Title</h1>{text}</div>",
    ],
)
def test_extracts_full_article_of_any_length_without_boilerplate(page, count):
    (html, texts), items = make_paragraphs(count), f"<li>{OTHER}" * 3
    distractors = {
        "long": make_paragraphs(40, seed=70)[0],
        "longer": make_paragraphs(count + 3, seed=70)[0],
    }
    actual = extract_main_text(
        page.format(links=LINKS, text=html, items=items, **distractors)
    )
    assert actual.split("\n\n") == ["Title", *texts]


@pytest.mark.parametrize("sizes", [(1, 9, 2), (9, 1, 1), (2, 2, 9)])
@pytest.mark.parametrize(
    "layout",
    [
        "<div id=content><h1>Title</h1><div><div><div>{}{}{}</div></div></div></div>",
        "<div class=a><div class=b><h1>Title</h1></div><div class=c><div class=part>{}</div>"
        "<div class=ad>Buy.</div><div class=part>{}</div><div class=part>{}</div></div></div>",
        "<main><h1>Title</h1>{}<section><h2>-</h2>{}</section>{}</main>",
        "<div class=a><h1>Title</h1>{}<div><h2>-</h2><div><h3>-</h3>{}</div></div>"
        "<div><h2>-</h2>{}</div></div>",
        "<div class=a><h2>Title</h2>{}<div class=b>{}</div>{}</div>",
        "<div><h1>Title</h1><div class='p x'>{}</div><div class='p y'>{}</div><div class=p>{}</div>"
        "</div>",
    ],
)
def test_extracts_full_article_split_across_containers(layout, sizes):
    sections = [make_paragraphs(size, seed=10 * n) for n, size in enumerate(sizes)]
    article = layout.format(*(html for html, _ in sections))
    actual = extract_main_text(
        f"<div class=l>{LINKS}</div>{article}<div class=r><p>{OTHER}</div>"
    )
    texts = [text for _, paragraphs in sections for text in paragraphs]
    assert [block for block in actual.split("\n\n") if block != "-"] == [
        "Title",
        *texts,
    ]


def test_keeps_nested_articles_and_sections_resembling_boilerplate():
    entries = "".join(
        f"<article><h3>Update</h3><p>{text}</article>" for text in (FIRST, SECOND)
    )
    page = (
        f"<article><h1>Live</h1>{entries}<p>{THIRD}<h2>Comments</h2><p>{OTHER}"
        "<section id=cookies><h2>Cookies</h2><p>Bake them.</section></article>"
    )
    expected = f"Live|Update|{FIRST}|Update|{SECOND}|{THIRD}|Comments|{OTHER}|Cookies|Bake them."
    assert extract_main_text(page).split("\n\n") == expected.split("|")


def test_extracts_sample_pages_without_classes_or_article_tags(sample_folder):
    for page in pq.read_table(f"{sample_folder}/pages.parquet")["html"].to_pylist():
        stripped_page = re.sub(' class="[^"]*"', "", page).replace("article>", "div>")
        assert extract_main_text(stripped_page) == extract_main_text(page) != ""


def make_random_page(seed: int) -> tuple[str, list[str]]:
    """Return a page with a random-length article and boilerplate, plus the expected text blocks.

    Each section randomly gets a semantic tag, a descriptive class or an uninformative class.
    """
    rng = random.Random(seed)
    blocks = [
        make_sentences(seed + n, rng.randint(1, 4)) for n in range(rng.randint(1, 8))
    ]
    wrap_paragraph = rng.choice(
        ["<p>{}</p>", "<p>{}", "<div class=para><p>{}</p></div>"]
    ).format

    def wrap_section(tag: str, class_name: str, inner_html: str) -> str:
        start_tag = rng.choice(
            [tag, f"div class={class_name}", f"div class=c{rng.randrange(99)}"]
        )
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    article = wrap_section(
        "article", "story", f"<h1>Title</h1>{''.join(map(wrap_paragraph, blocks))}"
    )
    columns = [
        article,
        wrap_section("aside", "sidebar", f"<p>{OTHER}</p><ul>{LINKS}</ul>"),
    ]
    rng.shuffle(columns)
    sections = (
        wrap_section("nav", "menu", f"<ul>{LINKS}</ul>"),
        wrap_section("dialog", "cookies", f"<p>{make_sentences(seed + 50, 1)}</p>"),
        *columns,
        wrap_section("section id=comments", "comments", COMMENTS_HTML),
        wrap_section("footer", "footer", make_sentences(seed + 60, 1)),
    )
    return "".join(sections), ["Title", *blocks]


def test_extracts_article_from_random_layouts():
    for seed in range(300):
        html, blocks = make_random_page(seed)
        assert extract_main_text(html).split("\n\n") == blocks, seed
        assert (
            extract_main_text(f"<div id=page>{html}</div>").split("\n\n") == blocks
        ), seed


def test_handles_edge_case_rows_and_column_name_collisions(table):
    cases = [
        (None, None, ""),
        (1, "", ""),
        *[(2, "<p>😀 twice", "😀 twice")] * 2,
        (3, "<div>" * 20_000 + "deep", "deep"),
        (4, "<p>Long." * 50_000, "\n\n".join(["Long."] * 50_000)),
    ]
    extracted_df = extract(table(cases, "page_id long, html string, Text string"))
    assert extracted_df.columns == ["page_id", "text", "n_chars"]
    assert_rows_equal(
        extracted_df, [(page_id, text, len(text)) for page_id, _, text in cases]
    )


def test_handles_empty_input(table):
    assert extract(table([], "page_id long, html string")).collect() == []
