"""Tests for main-text extraction on synthetic pages with common site layouts."""

import math
import random
import re
from collections import Counter
from html import unescape
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwatch.llm.html_blocks import PageReader
from shelfwatch.llm.html_text import PUNCTUATION, PathRatios, extract_main_text
from tests.llm.corpora import to_sorted_tuples, generate_text, with_conflicting_columns

RNG = random.Random(0)
FIRST, SECOND, THIRD, COMMENT, TEASER = (
    generate_text(RNG, n_words).replace("\n", " ") for n_words in (70, 50, 60, 45, 20)
)

HEADLINE = "<h1>A headline</h1>"
BODY = (
    f"<p class='lead'>{FIRST}</p><h2>Short heading</h2><p>{SECOND}<p>Yes."
    f"<ul><li>one<li>two</ul><blockquote><p>Quoted words</p></blockquote><p>{THIRD}</p>"
)
EXPECTED_LINES = [
    "A headline",
    FIRST,
    "Short heading",
    SECOND,
    "Yes.",
    "one",
    "two",
    "Quoted words",
    THIRD,
]

LINKS = (
    "<ul>" + "<li><a href='/x'>Another page, with a long title.</a></li>" * 30 + "</ul>"
)
COMMENTS = f"<div class='k2'><span>reader</span><p>{COMMENT}</p></div>" * 8

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{HEADLINE}{BODY}</article>"
        f"<section id='comments'>{COMMENTS}</section></main><aside><p>{FIRST * 9}</p></aside><footer>{TEASER}</footer>"
    ),
    "furniture inside the article": (
        f"<article class='post has-comments'><header>{HEADLINE}<p>By someone</p></header><div class='body'>{BODY}"
        f"<div class='ad-slot'>{COMMENT}</div><script>let p = '</p>';</script><p hidden>{COMMENT}</p></div>"
        f"<form><p>{COMMENT}</p><button>Send</button></form><div id='readerComments'>{COMMENTS}</div></article>"
    ),
    "telling classes": (
        f"<div class='cookie-notice'>{TEASER}</div><div class='page with-sidebar'><div class='menu'>{LINKS}</div>"
        f"<div class='story'>{HEADLINE}{BODY}</div><div class='sidebar'><p>{COMMENT}</p></div></div>"
    ),
    "a suspect wrapper and a long discussion": (
        f"<div class='sidebar-left'>{HEADLINE}{BODY}<p class='tags'><a href='/t'>A tag</a></p></div>"
        f"<div class='comments'>{COMMENTS * 3}</div><div class='masthead'><h1>Site</h1></div>"
    ),
    "teasers that are articles too": f"<article>{HEADLINE}{BODY}</article>"
    + f"<article><p>{TEASER}</article>" * 4,
    "comments that are articles within the article": (
        f"<article>{HEADLINE}{BODY}<section><h2>3 responses</h2>{f'<article><p>{COMMENT}</article>' * 3}</section>"
    ),
    "comments that are articles beside a plain story": (
        f"<div>{HEADLINE}{BODY}</div>"
        + f"<article class='comment-body'><p>{COMMENT}<p>{FIRST}<p>{THIRD}</article>"
        * 3
    ),
    "a body that is an article of its own": f"<article>{HEADLINE}<article>{BODY}</article></article>",
    "a header in the main element": f"<header><h1>Site</h1></header><main><header>{HEADLINE}</header>{BODY}</main>",
    "a wrapped header": f"<article><div><header>{HEADLINE}<p>By someone</p></header></div><div>{BODY}</div></article>",
    "a header by its class": f"<div><div class='post-header'>{HEADLINE}</div><div class='post-body'>{BODY}</div></div>",
    "a second-level headline": f"<article><header><h2>A headline</h2><p>By someone</p></header>{BODY}</article>",
    "inline adverts and hidden text": (
        f"<article>{HEADLINE}{BODY}<ins class='adsbygoogle'>Buy.</ins><span class='advert'>Buy more.</span>"
        f"<p style='visibility: hidden'>{TEASER}</p><p style='DISPLAY:NONE'>{TEASER}</p></article>"
    ),
    "an anchor that sounds like furniture": f"<div>{HEADLINE}{BODY.replace('<h2>', '<h2 id=related-work>')}</div>",
    "meaningless classes": (
        f"<div class='a1'>{LINKS}</div><div class='b7'><p>{TEASER}</p></div><div class='w'><div class='c3'>{HEADLINE}"
        f"<div class='c4'>{BODY}</div></div><div class='k1'>{COMMENTS}</div></div><div class='z'>{TEASER}</div>"
    ),
    "comments by the headline": f"<div>{HEADLINE}<div class='c4'>{BODY}</div><div class='k1'>{COMMENTS}</div></div>",
    "no classes": (
        f"<div>{LINKS}</div><div><p>{TEASER}</p></div><div>{HEADLINE}{BODY}</div><div><p>{COMMENT}</p></div>"
    ),
    "a layout table": (
        f"<table><tr><td colspan=3>{TEASER}<tr><td>{LINKS}<td>{HEADLINE}{BODY}<td><p>{COMMENT}</table>"
    ),
    "a form around everything": f"<form><div>{LINKS}</div><div>{HEADLINE}{BODY}</div></form>",
    "sections": f"<div>{TEASER}</div><div>{HEADLINE}<section>{BODY.replace('<h2>', '</section><section><h2>')}</div>",
    "no container": f"{LINKS.replace('<ul>', '<ul class=x>')}{HEADLINE}{BODY}",
    "a body in a widget": f"<div>{HEADLINE}<div class='widget-container'>{BODY}</div></div><div>{TEASER}</div>",
    "a list of comments in the article": f"<article>{HEADLINE}{BODY}<ol class=commentlist><li>{COMMENT}</ol></article>",
    "an advert tag that ends in a slash": f"<article>{HEADLINE}<div class=ad data-u=/x/>Buy now.</div>{BODY}</article>",
    "custom elements": (
        f"<article>{HEADLINE}<amp-ad><div>Buy now.</div></amp-ad>{BODY}<cookie-banner><p>{TEASER}</cookie-banner>"
    ),
    "furniture that only a label names": (
        f"<article>{HEADLINE}<div aria-label=Advertisement><p>{TEASER}</div>{BODY}"
        f"<section aria-label='Reader comments'><p>{COMMENT}</section><div itemprop=comment><p>{COMMENT}</div>"
    ),
    "comments that only a subheading names": f"<main>{HEADLINE}{BODY}<section><h2>8 Comments</h2>{COMMENTS}</section>",
    "an empty drawing": f"<article>{HEADLINE}<svg viewBox='0 0 1 1'/>{BODY}</article>",
    "comments in spans": (
        f"<article>{HEADLINE}{BODY}\n<span class=comment>{COMMENT}</span> <span class=comments><p>{TEASER}</span>"
    ),
    "a headline that is named a header": f"<div>{LINKS}</div><div><h1 class=page-header>A headline</h1>{BODY}</div>",
    "a subheading that is named a header": f"<div>{HEADLINE}{BODY.replace('<h2>', '<h2 class=section-header>')}</div>",
    "the header of a post": f"<header><h1>Site</h1></header><div class=post><header>{HEADLINE}</header>{BODY}</div>",
    "the header of a section": f"<header><h1>Site</h1></header><section><header>{HEADLINE}</header>{BODY}</section>",
    "several roles in capitals": f"<article>{HEADLINE}{BODY}<div role='doc-toc Navigation'><p>{COMMENT}</div>",
    "markup comments with odd ends": f"<article><!-->{HEADLINE}<!---><!-- gone --!>{BODY}</article>",
    "one comment far longer than the article": f"<div>{HEADLINE}{BODY}<div class=comment><p>{COMMENT * 40}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert PathRatios().main_text(page).split("\n") == EXPECTED_LINES


TOPICS = "discussion side-effects related-work market-share social-impact informed-consent cookies".split()
WRAPPERS = [
    "div class='post category-social'",
    "div class=content-sidebar-wrap",
    "form",
    "div id=widget-area",
]
SOURCES = (
    "<ul><li><a href='/1'>A first source</a><li><a href='/2'>A second source</a></ul>"
)


def extract_main_text_lines(page: str) -> list[str]:
    return PathRatios().main_text(page).split("\n")


def wrap_in_tag(inner_html: str, start_tag: str) -> str:
    return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"


@pytest.mark.parametrize("topic", TOPICS)
def test_keeps_section_with_boilerplate_like_id(topic):
    section = f"<section id={topic}><h2>On that</h2><p>{TEASER}</p></section>"
    assert extract_main_text_lines(f"<article>{HEADLINE}{BODY}{section}</article>") == [
        *EXPECTED_LINES,
        "On that",
        TEASER,
    ]


@pytest.mark.parametrize(
    "title", ["Ad hoc networks", "Header files", "Comments on the proof"]
)
def test_keeps_section_whose_id_is_its_title_slug(title):
    section = f"<div id={title.lower().replace(' ', '-')}><h2>{title}</h2><p>{TEASER}</p></div>"
    assert extract_main_text_lines(f"<article>{HEADLINE}{BODY}{section}</article>") == [
        *EXPECTED_LINES,
        title,
        TEASER,
    ]


def test_keeps_short_post_and_drops_long_comment_under_subheading():
    comments = f"<section id=comments><h2>Comments</h2><div id=comment-1><p>{COMMENT * 12}</div></section>"
    assert extract_main_text_lines(
        f"<article>{HEADLINE}<p>{TEASER}</p>{comments}</article>"
    ) == [EXPECTED_LINES[0], TEASER]


@pytest.mark.parametrize("wrapper", WRAPPERS)
def test_keeps_top_scoring_text_regardless_of_wrapper(wrapper):
    article = wrap_in_tag(f"<h2>A headline</h2>{BODY}", wrapper)
    assert (
        extract_main_text_lines(
            f"<nav>{LINKS}</nav>{article}<div><p>{TEASER}</div><footer>{COMMENT}</footer>"
        )
        == EXPECTED_LINES
    )


@pytest.mark.parametrize("length", [10, 200, 201, 5000])
def test_keeps_nested_article_body_regardless_of_intro_length(length):
    intro = (FIRST * 20)[:length].strip()
    page = f"<article>{HEADLINE}<p>{intro}</p><article>{BODY}</article></article>"
    assert extract_main_text_lines(page) == [
        EXPECTED_LINES[0],
        intro,
        *EXPECTED_LINES[1:],
    ]


def test_keeps_short_trailing_container_in_main_element():
    page = f"<main><div>{HEADLINE}{BODY}</div><div class=ad>{TEASER}</div><div><p>The end.</p></div></main>"
    assert extract_main_text_lines(page) == [*EXPECTED_LINES, "The end."]


def test_keeps_links_between_paragraphs_and_under_subheading():
    sources = ["A first source", "A second source"]
    assert extract_main_text_lines(
        f"<article><p>{FIRST}</p>{SOURCES}<p>{SECOND}</p></article>"
    ) == [FIRST, *sources, SECOND]
    assert extract_main_text_lines(
        f"<article><p>{FIRST}</p><h2>Sources</h2>{SOURCES}</article>"
    ) == [FIRST, "Sources", *sources]


def test_keeps_trailing_links_in_article_element():
    sources = ["A first source", "A second source"]
    assert extract_main_text_lines(
        f"{LINKS}<article><p>{FIRST}</p>{SOURCES}</article>"
    ) == [FIRST, *sources]
    assert extract_main_text_lines(
        f"<article>{HEADLINE}<p><a href='/1'>{TEASER}</a></p></article>"
    ) == [EXPECTED_LINES[0], TEASER]


@pytest.mark.parametrize("seed", range(30))
def test_extracts_full_article_split_across_uneven_containers(seed):
    rng = random.Random(seed)
    tags = rng.choices(["div", "section"], k=rng.randint(1, 3))
    lines = [EXPECTED_LINES[0]]
    article = HEADLINE
    for i in range(rng.randint(2, 6)):
        paragraphs = (
            [FIRST, SECOND, THIRD]
            if i == 1
            else [rng.choice(["It rained.", TEASER, SECOND])]
        )
        container = "".join(wrap_in_tag(line, "p") for line in paragraphs)
        for tag in tags:
            container = wrap_in_tag(container, f"{tag} class=x{i}")
        lines = lines + paragraphs
        article = (
            article
            + container
            + rng.choice(["", f"<div class=ad><p>{COMMENT}</p></div>"])
        )
    assert (
        extract_main_text_lines(
            f"<div>{LINKS}</div><div>{article}</div><div><div><p>{TEASER}</div></div>"
        )
        == lines
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{HEADLINE}<div class=standfirst>{SECOND}</div><div class=text>{BODY}</div></div>",
        f"<article><header>{HEADLINE}<p class=x>{SECOND}</p><p class=y>By someone</p></header>{BODY}</article>",
    ],
    ids=["in a box", "in the header"],
)
def test_keeps_lead_paragraph_under_headline(page):
    assert extract_main_text_lines(page) == [
        EXPECTED_LINES[0],
        SECOND,
        *EXPECTED_LINES[1:],
    ]


@pytest.mark.parametrize(
    "start_tag",
    ["div class='body ad-free'", "section aria-label='Comments on a proof'", "div"],
)
def test_keeps_section_with_incidental_boilerplate_keywords(start_tag):
    section = wrap_in_tag(f"<h2>Comments</h2><p>{TEASER}</p>", start_tag)
    assert extract_main_text_lines(f"<article>{HEADLINE}{BODY}{section}</article>") == [
        *EXPECTED_LINES,
        "Comments",
        TEASER,
    ]


@pytest.mark.parametrize("start_tag", ["footer", "aside", "div role=dialog"])
def test_long_semantic_boilerplate_does_not_displace_semantic_article(start_tag):
    assert extract_main_text_lines(
        "<article><p>ok then</p></article>"
        + wrap_in_tag(f"<p>{COMMENT}" * 500, start_tag)
    ) == ["ok then"]


@pytest.mark.parametrize(
    "story",
    [
        "article",
        "main",
        "div role=main",
        "div role=article",
        "div itemprop=articleBody",
    ],
)
@pytest.mark.parametrize(
    "furniture", ["aside", "div class=sidebar", "section id=comments"]
)
def test_extracts_single_word_semantic_article_without_boilerplate(story, furniture):
    for length in (1, 6, 500):
        assert extract_main_text_lines(
            wrap_in_tag("<p>word</p>", story)
            + wrap_in_tag(f"<p>{COMMENT}" * length, furniture)
        ) == ["word"]


def test_drops_cookie_banner_longer_than_article():
    assert extract_main_text_lines(
        f"<article><p>word</p></article><div class=cookie-banner><p>{COMMENT}</div>"
    ) == ["word"]


def test_keeps_content_with_sidebar_class_beside_teaser_or_inside_main():
    assert (
        extract_main_text_lines(
            f"<div class=sidebar>{HEADLINE}{BODY}</div><article><p>Elsewhere.</p></article>"
        )
        == EXPECTED_LINES
    )
    assert (
        extract_main_text_lines(f"<main><div class=sidebar>{BODY}</div></main>")
        == EXPECTED_LINES[1:]
    )


def test_keeps_article_with_headline_beside_much_longer_container():
    page = f"<article>{HEADLINE}<p>Short.</p></article><div class=x>{BODY * 5}</div>"
    assert extract_main_text_lines(page) == [
        EXPECTED_LINES[0],
        "Short.",
        *EXPECTED_LINES[1:] * 5,
    ]


@pytest.mark.parametrize(
    "rest",
    ["<aside>", "<footer>", "<div role=dialog>", "<main></main><div class=sidebar>"],
)
def test_boilerplate_only_page_returns_empty_text(rest):
    assert (
        PathRatios().main_text(f"<nav>{LINKS}</nav>{rest}<p>{COMMENT}<p>{FIRST}") == ""
    )


@pytest.mark.parametrize(
    ("part", "lines"),
    [
        (
            "<table><tr class=header><th>Year<th>Rain<tr class=odd><td>2020<td>3</table>",
            ["Year", "Rain", "2020", "3"],
        ),
        (
            "<blockquote><p>Be brief.</p><footer>A poet</footer></blockquote>",
            ["Be brief.", "A poet"],
        ),
        ("<div hidden=until-found><p>Folded away.</p></div>", ["Folded away."]),
        (
            "<div><code><span class=comment># Add one.</span></code></div>",
            ["# Add one."],
        ),
        (
            "<div>Their <span class=comment>remark</span> stands.</div>",
            ["Their remark stands."],
        ),
    ],
    ids=[
        "table header",
        "attribution",
        "folded section",
        "listing",
        "span in a sentence",
    ],
)
def test_keeps_content_with_boilerplate_like_markup(part, lines):
    assert (
        extract_main_text_lines(f"<article>{HEADLINE}{BODY}{part}</article>")
        == EXPECTED_LINES + lines
    )


def test_keeps_articles_with_same_heading_level_and_drops_teasers():
    titles = [
        "<h2>Another</h2>",
        "<h3>A lesser one</h3>",
        "<h2><a href='/1'>Elsewhere</a></h2>",
    ]
    siblings = "".join(f"<article>{title}<p>{TEASER}</p></article>" for title in titles)
    assert extract_main_text_lines(
        f"<article><h2>A headline</h2>{BODY}</article>{siblings}"
    ) == [*EXPECTED_LINES, "Another", TEASER]


def generate_random_page(rng: random.Random) -> tuple[str, list[str]]:
    """Return a page and its expected lines, with random wrappers and boilerplate in and around the article."""

    def generate_paragraph(max_words: int = 120) -> str:
        return generate_text(rng, rng.randint(25, max_words)).replace("\n", " ")

    def generate_boilerplate(in_article: bool) -> str:
        comments = "".join(
            f"<li><b>reader</b><p>{generate_paragraph()}</p></li>"
            for _ in range(rng.randint(1, 9))
        )
        names = "ad ad-slot sidebar newsletter share-buttons cookieNotice related-posts promo-3 sitefooter".split()
        variants = [
            wrap_in_tag(
                generate_paragraph(40),
                f"div {rng.choice(['class', 'id'])}={rng.choice(names)}",
            ),
            wrap_in_tag(
                f"<p>{generate_paragraph()}</p>",
                rng.choice(["aside", "footer", "div role=dialog"]),
            ),
            wrap_in_tag(
                comments,
                f"ol class={rng.choice(['commentlist', 'comments', 'js-comment-tree'])}",
            ),
            f"<form><p>Join us.</p><input></form><script>1 < 2</script><nav>{LINKS}</nav>",
        ]
        return "".join(
            rng.choices(
                variants if in_article else [*variants, f"<div>{LINKS}</div>"],
                k=rng.choice([0, 0, 1, 2]),
            )
        )

    lines = ["A headline"]
    parts = [wrap_in_tag("A headline", rng.choice(["h1", "h2"]))]
    for topic in rng.sample(TOPICS, rng.randint(1, 4)):
        part_lines = [generate_paragraph() for _ in range(rng.randint(2, 4))]
        part = "".join(
            f"<p>{text}</p>{generate_boilerplate(in_article=True)}"
            for text in part_lines
        )
        if len(lines) > 1 and rng.random() < 0.5:
            part_lines, part = [topic, *part_lines], wrap_in_tag(
                f"<h3>{topic}</h3>{part}", f"section id={topic}"
            )
        lines, parts = lines + part_lines, [*parts, part]
    page = wrap_in_tag(
        "".join(parts), rng.choice(["article", "div", "div class=entry", *WRAPPERS])
    )
    for start_tag in rng.sample(
        ["main", "div", "section", "div class='x7 has-sidebar'", *WRAPPERS],
        rng.randint(0, 3),
    ):
        page = wrap_in_tag(
            generate_boilerplate(in_article=False)
            + page
            + generate_boilerplate(in_article=False),
            start_tag,
        )
    return (
        f"<header><h1>Site</h1></header>{generate_boilerplate(in_article=False)}{page}{generate_boilerplate(in_article=False)}",
        lines,
    )


def test_extracts_article_from_random_layouts():
    pages = [generate_random_page(random.Random(seed)) for seed in range(300)]
    assert [
        seed
        for seed, (page, lines) in enumerate(pages)
        if extract_main_text_lines(page) != lines
    ] == []


def test_sample_pages_yield_article_element_at_default_threshold_but_not_zero(
    medium_folder,
):
    for html in pq.read_table(f"{medium_folder}/pages.parquet")["html"].to_pylist():
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        lines = [
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        ]
        article = "\n".join(filter(None, lines))
        assert (
            PathRatios().main_text(html)
            == article
            != PathRatios(threshold=0).main_text(html)
        )


@pytest.mark.parametrize("seed", range(20))
def test_path_ratios_match_per_element_reference(seed):
    rng = random.Random(seed)
    decay = PathRatios().fading

    def generate_container(depth: int) -> str:
        children = [
            (
                generate_container(depth - 1)
                if depth and rng.random() < 0.6
                else f"<p>{generate_text(rng, 30)}</p>"
            )
            for _ in range(3)
        ]
        return f"<div class='{rng.choice('uv')}'>{''.join(children)}</div>"

    html = generate_container(3)
    path_counts = Counter()
    texts = []

    def visit(element: ElementTree.Element, path: str) -> None:
        path_counts[path] += 1
        for child in element:
            if child.tag == "div":
                visit(child, path + child.get("class"))
            else:
                texts.append((path, child.text))

    def compute_ratio(path: str, metric) -> float:
        subtree_texts = [
            (text_path, text) for text_path, text in texts if text_path.startswith(path)
        ]
        return sum(
            metric(text)
            / path_counts[text_path]
            * decay ** (len(text_path) - len(path))
            for text_path, text in subtree_texts
        )

    visit(ElementTree.fromstring(html), "")
    expected = [
        math.sqrt(
            compute_ratio(path, len)
            * compute_ratio(path, lambda text: text.count(".") + 1)
        )
        for path in path_counts
    ]
    scores = PathRatios().fused(PageReader(PUNCTUATION).read(html).paths, Counter())
    assert sorted(
        score for path, score in scores.items() if path.tag == "div"
    ) == pytest.approx(sorted(expected))


def test_extracts_paragraphs_delimited_by_div_or_br():
    lines = [FIRST, "Yes.", SECOND, THIRD]
    for article in (
        "".join(f"<div class='t'>{line}</div>" for line in lines),
        "<br><br>".join(lines),
    ):
        assert (
            PathRatios()
            .main_text(f"<div>{article}</div><div>{COMMENTS}</div>")
            .split("\n")
            == lines
        )


def test_punctuation_distinguishes_prose_from_longer_keyword_list():
    sentences = "Short, plain words. " * 20
    keywords = "keyword " * 80
    assert (
        PathRatios().main_text(f"<div>{keywords}</div><div>{sentences}</div>")
        == sentences.strip()
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt; b&nbsp;&#233;&#x1F600;\n\t&copy c </p>", "a &lt; b é😀 © c"),
        ("<p>un<b>broken</b> <a href='/'>link</a><!-- gone --></p>", "unbroken link"),
        (
            "<p><b>never closed<br>next line<p>next</b> block",
            "never closed\nnext line\nnext block",
        ),
        (
            "<P TITLE='a > b' data-x=it's>Odd &#"
            + "9" * 5000
            + ";<SCRIPT>1 <p> 2</Script>",
            "Odd \ufffd",
        ),
        ("<p>Padded &#" + "0" * 5000 + "65;&#00;", "Padded A\ufffd"),
        ("<p>same.</p><p>same.</p>", "same.\nsame."),
        ("<div>Tie one.</div><div>Tie two.</div>", "Tie one.\nTie two."),
        ("no markup, and 1 < 2", "no markup, and 1 < 2"),
        ("<![odd]><p>after a marked section</p></div></p>", "after a marked section"),
        ("<div class='has-sidebar'><p>No sidebar itself.</div>", "No sidebar itself."),
        ("<nav>Only a menu.</nav><form>And a form.</form>", ""),
        ("<div><a href='/'>Only a link.</a></div>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_handles_markup_edge_cases(html, text):
    assert PathRatios().main_text(html) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert PathRatios().main_text("<div>" * 20_000 + "Deep down.") == "Deep down."
    assert PathRatios().main_text("<p><i>Line, again." * 30_000) == "\n".join(
        ["Line, again."] * 30_000
    )


@pytest.mark.parametrize(
    "ending", ["<a " * 100_000, "<!--" * 100_000, "<p " + 'a="' * 100_000], ids=len
)
def test_unterminated_tag_consumes_rest_of_page(ending):
    assert PathRatios().main_text(f"<p>Hello.{ending}") == "Hello."


TAG_NAMES = "a b p li td tr table div h1 article header form script svg title".split()
TAGS = [f"<{slash}{name}>" for name in TAG_NAMES for slash in ("", "/")]
MARKUP_FRAGMENTS = st.sampled_from([*TAGS, "<br/>", "<![", "<!--", "<?", "&#"])


@given(
    st.lists(MARKUP_FRAGMENTS | st.text("x. <>&\n'\"=/", max_size=4), max_size=60).map(
        "".join
    )
)
def test_malformed_html_yields_whitespace_normalized_lines(html):
    text = PathRatios().main_text(html)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>Twice.", "old"),
        (None, "<p>Twice.", "old"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    expected = [(1, ""), (2, ""), (None, "Twice."), (None, "Twice.")]
    assert (
        to_sorted_tuples(extract_main_text(pages_df).select("page_id", "text"))
        == expected
    )
    assert extract_main_text(pages_df.where("page_id < 0")).collect() == []
