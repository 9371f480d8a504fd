"""Tests for HTML parsing, wrapper inference and article extraction. All pages are synthetic."""

import random
import re
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.extraction import extract_main_text, infer_host_wrappers
from skyledger.llm.markup import parse_page
from skyledger.llm.wrappers import (
    GROUP,
    TEXT,
    Filling,
    infer_wrapper,
    parse_layout_pattern,
    merge_by_code,
)
from tests.llm.support import random_words, with_clashing_columns
from tests.support import assert_rows, collect_rows, table

TAGS = [
    "<div>",
    "</div>",
    "<p>",
    "<h2>",
    "</h2>",
    "<ul><li>",
    "<li>",
    "</ul>",
    "<dt>",
    "<dd>",
]
TAG_SOUP = st.lists(st.sampled_from([*TAGS, "a", "b", "c", "<br>"]), max_size=25).map(
    "".join
)


def pages_table(spark, rows):
    return with_clashing_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def infer_wrapper_from_html(*sources):
    patterns = []
    for number, page in enumerate(map(parse_page, sources)):
        slot_texts = sorted(dict(zip(page.slots, page.blocks)).items())
        fillings = [
            Filling(number, slot, 1, 1, 0, crc32(text.encode()))
            for slot, text in slot_texts
        ]
        patterns.append(parse_layout_pattern(page.layout, fillings))
    return infer_wrapper(patterns)


def find_match_ends(pattern, tokens, starts):
    """Return all possible end positions of matches that begin at any position in `starts`."""

    def consume_token(token, positions):
        return {pos + 1 for pos in positions if tokens[pos : pos + 1] == [token]}

    def match_once(positions):
        if pattern.label == TEXT:
            return consume_token(TEXT, positions)
        if pattern.label != GROUP:
            positions = consume_token(f"<{pattern.label}>", positions)
        for child in pattern.children:
            positions = find_match_ends(child, tokens, positions)
        return positions if pattern.label == GROUP else consume_token("</>", positions)

    ends = match_once(starts)
    while pattern.repeated and (new_ends := match_once(ends) - ends):
        ends |= new_ends
    return ends | starts if pattern.optional else ends


def make_article(number):
    return [
        " ".join(random_words(100 * number + n, 30 if n else 5))
        for n in range(2 + number % 4)
    ]


def make_semantic_page(number):
    title, *paragraphs = make_article(number)
    comments = f"<article><p>{' '.join(random_words(number, 90))}</p></article>" * (
        number % 3
    )
    return f"""<body class="has-sidebar"><header><h1>Site</h1></header>
        <div id="cookieNotice">We use cookies</div><nav><a href="/">Home</a></nav>
        <div class="with-sidebar"><article><header><h1>{title}</h1></header>
        <p>{f'</p><div class="ad-slot">Offer {number}</div><p>'.join(paragraphs)}</p>
        <div>Thanks for reading</div><form><p>Your name</p></form></article>
        <aside>More {number}</aside></div><section class="comments">{comments}</section>
        <footer>Page {number}</footer>"""


def make_plain_page(number):
    title, *paragraphs = make_article(number)
    menu = "".join(
        f'<li><a href="/{n}">Part {n + number}</a>' for n in range(2 + number % 3)
    )
    return f"""<div><ul>{menu}</ul></div>{f"<div>Offer {number}</div>" * (number % 2)}
        <div><h1>{title}</h1><div>Print this page</div><p>{"<p>".join(paragraphs)}</div>
        <div><h3>About</h3><p>{" ".join(random_words(0, 200))}</p></div><div>Served in {number} ms</div>"""


def make_page_with_comments(number):
    """Build a page with more comment than story text and an `article` teaser. Every sixth has no story."""
    title, *paragraphs = make_article(number)
    comments = "".join(
        f"<div><p>{text} {text}</p></div>" for text in make_article(number + 40)[1:]
    )
    content = f"""<div><h1>{title}</h1><p>{"<p>".join(paragraphs)}</div><div>{comments}</div>
        <article><h2>Next: part {number}</h2></article>"""
    return f"{content if number % 6 else ''}<div>Written and published by the example club</div>"


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<P>a<B>b</b> \n c<br>d<p>e", ["ab c", "d", "e"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy 1 < 2",
            ["<b> &amp; éé © 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">c<style>',
            ["c"],
        ),
        (
            "<p>a <svg><g>x</g></svg><span class=ad><span>y</span>z</span>b<p hidden>c",
            ["a b"],
        ),
        ("</div><table><tr><td>a<td>b<tr><td>c</table><p", ["a", "b", "c"]),
        ("<div>" * 3000 + "deep</div>&#" + "9" * 5000, ["deep", "\ufffd"]),
    ],
    ids=["blocks", "references", "scripts", "hidden", "unclosed", "extreme"],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert parse_page(html).blocks == blocks


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = infer_wrapper_from_html(
        "<h1>A</h1><dl><dt>a<dd>1</dl><p>x",
        "<h1>B</h1><h2>new</h2><dl><dt>b<dd>2<dt>c<dd>3<dt>d<dd>4</dl><p>y<p>z",
    )
    assert str(wrapper) == "(<h1>#</><h2>#</>?<dl>(<dt>#</>?<dd>#</>?)+</><p>#</>+)"


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=5))
def test_wrapper_matches_all_source_pages_and_contains_each_slot_once(sources):
    wrapper = infer_wrapper_from_html(*sources)
    layouts = [parse_page(html).layout for html in sources]
    for tokens in (re.findall("<[^>]*>|#", layout) for layout in layouts):
        assert len(tokens) in find_match_ends(wrapper, tokens, {0})
    actual_slots = sorted(filling[:2] for filling in wrapper.fillings())
    assert actual_slots == [
        (n, slot)
        for n, page_layout in enumerate(layouts)
        for slot in range(page_layout.count(TEXT))
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=8))
def test_merged_wrapper_matches_all_source_pages(sources):
    wrapper = merge_by_code(list(enumerate(map(infer_wrapper_from_html, sources))))
    for tokens in (
        re.findall("<[^>]*>|#", parse_page(html).layout) for html in sources
    ):
        assert len(tokens) in find_match_ends(wrapper, tokens, {0})


def test_extracts_articles_with_and_without_semantic_markup(spark):
    page_builders = {
        "http://marked.example/": make_semantic_page,
        "http://bare.example/": make_plain_page,
    }
    rows = [
        (n, url, make_page(n))
        for url, make_page in page_builders.items()
        for n in range(24)
    ]
    expected = [(n, url, "\n".join(make_article(n))) for n, url, _ in rows]
    rows += [(n, None, make_page_with_comments(n)) for n in range(24)]
    expected += [
        (n, None, "\n".join(make_article(n)) if n % 6 else "") for n in range(24)
    ]
    assert_rows(extract_main_text(pages_table(spark, rows)), expected)


def test_handles_edge_case_pages_and_host_with_many_layouts(
    spark, without_broadcasts, either_plan
):
    lines = [f"line {n}" for n in range(50_000)]
    cases = [
        (None, None, None, ""),
        (1, "no host", "", ""),
        (2, None, "just text", "just text"),
        (
            3,
            "http://a.example",
            "<nav>menu</nav><article> </article><div>rest</div>",
            "",
        ),
        (4, "http://b.example", "<article><p>" + "<p>".join(lines), "\n".join(lines)),
        (6, "http://b.example", "<article><dt>" + "<dt>".join(lines), "\n".join(lines)),
        (
            7,
            "http://c.example",
            "<h2 id=search>T</h2><pre>a <i class=comment># b",
            "T\na # b",
        ),
        *[(5, "http://copies.example", "<article><h1>T</h1><p>same", "T\nsame")] * 9,
        *(
            (n, "http://many.example", "<div>" * n + f"<p>t{n}", f"t{n}")
            for n in range(40)
        ),
    ]
    pages_df = pages_table(spark, [case[:3] for case in cases])
    extracted_df = extract_main_text(pages_df, layouts_per_wrapper=10)
    assert_rows(extracted_df, [(page_id, url, text) for page_id, url, _, text in cases])
    assert (
        infer_host_wrappers(pages_df, layouts_per_wrapper=10)
        .filter("host = 'many.example'")
        .count()
        == 1
    )


def make_unique_footer(number):
    """Return a footer that makes the page's layout unique."""
    class_suffix = "".join(chr(ord("a") + int(digit)) for digit in str(number))
    return f'<footer class="x{class_suffix}">Page {number}</footer>'


@pytest.mark.parametrize("layouts_per_wrapper", [10, 10_000])
def test_detects_template_text_across_all_pages_of_skewed_host(
    spark, layouts_per_wrapper
):
    def make_page(number, extra_html=""):
        title, *paragraphs = make_article(number)
        body = (
            f"<h1>{title}</h1><div>Print this page</div><p>{'<p>'.join(paragraphs)}</p>"
        )
        return f"<article>{body}{extra_html}</article>{make_unique_footer(number)}"

    cases = [(make_page(n), make_article(n)) for n in range(200)]
    cases += [(make_page(200, "<pre>x = 1</pre>"), [*make_article(200), "x = 1"])] * 30
    pages_df = pages_table(
        spark, [(n, "http://a.example", html) for n, (html, _) in enumerate(cases)]
    )
    expected = [(n, "\n".join(blocks)) for n, (_, blocks) in enumerate(cases)]
    assert_rows(extract_main_text(pages_df, layouts_per_wrapper).drop("url"), expected)


def test_layouts_per_wrapper_does_not_affect_wrappers_or_extracted_text(spark):
    rng = random.Random(0)
    fragments = [*TAGS, "a", "b", "c", "<a href=/>d</a>"]
    html_pages = ["".join(rng.choices(fragments, k=20)) for _ in range(120)]
    pages_df = pages_table(
        spark,
        [(n, f"http://{n // 115}.example", html) for n, html in enumerate(html_pages)],
    )
    for transform in (infer_host_wrappers, extract_main_text):
        assert_rows(transform(pages_df, 6), collect_rows(transform(pages_df, 10_000)))


def test_detects_boilerplate_at_any_nesting_depth(spark):
    def make_page(number, depth):
        title, *paragraphs = make_article(number)
        return f"""{'<div><a href="/">Part</a>' * depth}<nav>Menu {number}</nav>
            <article><h1>{title}</h1><div class=ad>Offer {number}</div><p>{"<p>".join(paragraphs)}
            </article><aside>More {number}</aside><footer>Page {number}</footer>"""

    depths = (5, 70, 5000)
    rows = [
        (n, f"http://{depth}.example", make_page(n, depth))
        for depth in depths
        for n in range(3)
    ]
    expected = [(n, url, "\n".join(make_article(n))) for n, url, _ in rows]
    assert_rows(extract_main_text(pages_table(spark, rows)), expected)


def test_modifier_classes_do_not_mark_element_as_boilerplate(spark):
    cases = [
        (
            '<article><h1>T</h1><div class="body has-ads"><p>a<div class=ad>x</div><p>b',
            "T\na\nb",
        ),
        (
            "<article><h1>T</h1><div class=with_comments><p>a</div><div id=comments>x",
            "T\na",
        ),
        ('<article class="post category-social tag-cookies"><h2>T</h2><p>a', "T\na"),
        (
            '<article><p>a <span class="without-ads">b</span><div class="share has-icons">x',
            "a b",
        ),
        (
            '<article><p>a<div class="category-menu">x</div><div class="box-with-ads">y',
            "a",
        ),
    ]
    rows = [(n, f"http://{n}.example", html) for n, (html, _) in enumerate(cases)]
    expected = [(n, url, cases[n][1]) for n, url, _ in rows]
    assert_rows(extract_main_text(pages_table(spark, rows)), expected)


def test_posts_on_different_topics_share_a_layout():
    posts = (f'<article class="post post-{n} tag-{"ab"[n]}"><p>text' for n in range(2))
    assert {parse_page(html).layout for html in posts} == {"<article.post><p>#</></>"}


def test_keeps_table_header_row_only_inside_article(spark):
    table_html = '<table><tr class="header"><td>top<tr><td>rest</table>'
    rows = [
        (1, "http://a.example", f"<article><p>a</p>{table_html}"),
        (2, "http://b.example", table_html),
    ]
    extracted_df = extract_main_text(pages_table(spark, rows)).drop("url")
    assert_rows(extracted_df, [(1, "a\ntop\nrest"), (2, "rest")])


def test_parses_custom_element_with_boilerplate_name_as_block():
    page = parse_page(
        "<p>a <time-ago>b</time-ago></p><cookie-notice>x</cookie-notice>c"
    )
    assert page.blocks == ["a b", "x", "c"]
    assert page.layout == "<p>#</><div.cookie.notice>#</>#"
