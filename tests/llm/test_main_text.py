"""Tests for main text extraction. All pages are synthetic, and any malformed HTML is intentional."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rinkline.llm.jobs import page_texts
from rinkline.llm.main_text import extract_main_text, main_text, find_dense_regions
from rinkline.llm.tables import TABLE_SCHEMAS
from tests.comparing import values
from tests.llm.corpus import make_dataframe, generate_text

TITLE = "A headline"
FIRST = generate_text(1, 50)
SHORT = "Indeed."
LAST = generate_text(2, 30)
ARTICLE = "\n".join([TITLE, FIRST, SHORT, LAST])
BODY = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 4)}</a>' for i in range(8))
    + "</ul>"
)
NOTICE = generate_text("notice", 18)
REMARK = generate_text("remark", 120)
HEAD = '<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p>";</script></head>'
TAG_NAMES = [
    "div",
    "p",
    "h1",
    "article",
    "section",
    "li",
    "td",
    "tr",
    "a href",
    "b",
    "br",
    "nav",
    "svg",
    "main",
]
TAG_STRATEGY = st.builds(
    "<{}{}>".format, st.sampled_from(["", "", "/"]), st.sampled_from(TAG_NAMES)
)

LAYOUTS = {
    "semantic elements": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><!-- <p>x</p> --><div>{NOTICE}</div>
        <main><article><header><h1>{TITLE}</h1></header>{BODY}<footer>{NOTICE}</footer>
        <article><p>{REMARK}</p></article></article><aside>{REMARK}</aside></main><footer>{NOTICE}</footer>""",
    "telling class names": f"""<div id="cookieBar">{NOTICE}</div><div class="page has-sidebar"><h1>{TITLE}</h1>
        <p>{FIRST}</p><div class="ad-slot"><p>{NOTICE}</p></div><p>{SHORT}<span class="share">Share</span><p>{LAST}
        <div class="sidebar">{NOTICE}</div></div>""",
    "meaningless class names": f"""<div class="a">{LINKS}</div><div class="b"><p>{NOTICE}</p></div>
        <div class="c"><h1>{TITLE}</h1>{BODY}</div><div class="d"><h3>Replies</h3>
        {f'<div class="e"><b>Someone</b><p>{REMARK}</p></div>' * 4}</div><div class="f">{NOTICE}</div>""",
    "site name as a headline": f"""<div><h1>Site</h1><p>{NOTICE}</p></div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><p>{REMARK}</p><p>{REMARK}</p></div>""",
    "article without a headline": f"<article><h2>{TITLE}</h2>{BODY}</article><article>{REMARK}</article>",
    "headline above the body": f"<div><h1>{TITLE}</h1><div>{BODY}</div></div><div>{LINKS}{NOTICE}</div>",
    "links inside the body": f"<div><h1>{TITLE}</h1><p>{FIRST}</p>{LINKS}<p>{SHORT}</p><p>{LAST}</p></div>{NOTICE}",
    "links inside the article": f"""<article><h1><a href="/">{TITLE}</a></h1><p>{FIRST}</p>
        <p><a href="/">{SHORT}</a></p><p>{LAST}</p>{LINKS}</article>""",
    "sections": f"""<div><h1>{TITLE}</h1><section><p>{FIRST}</p></section>
        <section><h2>{SHORT}</h2><p>{LAST}</p></section></div><div>{NOTICE}</div>""",
    "lead before the body": f"""{LINKS}<div><h1>{TITLE}</h1><p>{FIRST}</p>
        <div class="a"><div class="b"><h2>{SHORT}</h2><p>{LAST}</p></div></div></div><div>{NOTICE}</div>""",
    "ending after the body": f"""{LINKS}<div><h1>{TITLE}</h1><div><p>{FIRST}</p><p>{SHORT}</p></div><p>{LAST}</p>
        {f'<div class="e"><b>Someone</b><p>{NOTICE}</p></div>' * 3}</div>""",
    "header inside main": f"""<header><h1>Site</h1></header><main><header><h1>{TITLE}</h1></header>
        <div><p>{FIRST}</p><p>{SHORT}</p></div><p>{LAST}</p></main>""",
    "columns in a page wrapper": f"""<div><h1>{TITLE}</h1><div class="a">{BODY}</div>
        <div class="b"><p>{NOTICE}</p><p>{NOTICE}</p></div></div>""",
    "table layout": f"""<TABLE><TR><TD>{LINKS}<TD><B>{TITLE}</B><BR>{FIRST}<BR><BR>{SHORT}<BR>{LAST}
        <TR><TD>{NOTICE}</TABLE>""",
    "flat page": f"{LINKS}<h1>{TITLE}</h1>{BODY}{LINKS}<p>All rights reserved</p>",
    "page in a form": f"""<form><nav>{LINKS}</nav><div><h1>{TITLE}</h1>{BODY}<p hidden>{NOTICE}</p>
        <p style="display: none">x</p><select><option>x</select></div></form>""",
    "classes that name topics": f"""<article class="post category-social tag-ads"><h2>{TITLE}</h2>{BODY}
        <div class="no-comments">{NOTICE}</div></article><div>{NOTICE}</div>""",
    "class that names what is absent": f'<div class="content no-sidebar"><h2>{TITLE}</h2>{BODY}</div>',
    "anchors made of prose": f"""<article><h1>{TITLE}</h1><section id="side-effects"><p>{FIRST}</p></section>
        <h2 id="related-work" class="section-header">{SHORT}</h2><p>{LAST}</p>
        <section id="related-posts"><p>{REMARK}</p></section></article>""",
    "highlighted code": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p>
        <pre><code><span class="comment">{SHORT}</span></code></pre><p>{LAST}</p></article>""",
    "furniture known by label or heading": f"""<article><h1>{TITLE}</h1><div aria-label="Advertisement">{NOTICE}</div>
        <div aria-label="The social cost of ads">{BODY}</div>
        <div class="x"><h3>3 comments</h3><div><b>Someone</b><p>{REMARK}</p></div></div></article>""",
    **{
        f"lesser title in {opening}": f"""<{opening}><nav>{LINKS}</nav><div><h2>{TITLE}</h2>{BODY}</div>
            <div class="sidebar"><p>{NOTICE}</p><p>{REMARK}</p></div></{opening.split()[0]}><div>{NOTICE}</div>"""
        for opening in (
            'div class="content-sidebar-wrap"',
            'div class="has-sidebar"',
            'div id="with-comments"',
            "form",
        )
    },
    "only surge in a box named as furniture": f'{LINKS}<div class="widget"><h2>{TITLE}</h2>{BODY}</div>',
    "headers within the article": f"""<article><header class="entry-header"><h2>{TITLE}</h2><p>{FIRST}</p></header>
        <section><header><h3>{SHORT}</h3></header><p>{LAST}</p></section></article>""",
    "inline class that names a value": f"""<div><h1>{TITLE}</h1><p>{FIRST}</p>
        <p><span class="share-price">{SHORT}</span></p><p>{LAST}</p></div>""",
    "linked sentence": f'<div><h1>{TITLE}</h1><p>{FIRST}</p><p><a href="/">{SHORT[:-1]}</a>.</p><p>{LAST}</p></div>',
    "comments under a bare heading": f"""<article><h1>{TITLE}</h1>{BODY}<h3>Comments</h3>
        <h4>Someone</h4><p>{REMARK}</p></article>""",
    "stray and missing tags": f"</div></p><b><article><h1>{TITLE}</h1></b><p><i>{FIRST}<br><p>{SHORT}</span><p>{LAST}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"{HEAD}<body>{LAYOUTS[layout]}</body></html>") == ARTICLE


def test_dense_regions_extend_to_surrounding_gaps():
    lengths = [5, 0, 0, 0, 10, 40, 0, 0, 70, 3, 0, 0, 0, 20, 0, 0, 0, 30, 30]
    assert find_dense_regions(lengths, window=3, surge=60) == [
        range(4, 10),
        range(17, 19),
    ]
    assert (
        find_dense_regions([0, 4, 0, 0, 0, 2]) == [range(1, 2)]
        and find_dense_regions([0, 0]) == find_dense_regions([]) == []
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.just(0) | st.integers(1, 70), max_size=30))
def test_flat_page_extraction_matches_reference_sliding_window(lengths):
    page = "".join(
        f"<p>{'x' * length}</p>" if length else '<p><a href="/">link</a></p>'
        for length in lengths
    )
    window_sums = [
        sum(lengths[max(end - 3, 0) : end]) for end in range(len(lengths) + 4)
    ]
    dense_window_ends = [
        end
        for end, total in enumerate(window_sums)
        if total >= min(60, max(window_sums))
    ]
    region_start = max(
        end for end in range(dense_window_ends[0] + 1) if window_sums[end] == 0
    )
    region_end = window_sums.index(0, dense_window_ends[-1])
    assert main_text(page) == "\n".join(
        "x" * length for length in lengths[region_start:region_end] if length
    )


def test_prefers_short_article_over_long_surrounding_text():
    assert (
        main_text(
            f"<div>{REMARK}</div><article><h1>Hi.</h1><p>Hi.</article><div>{REMARK}</div>"
        )
        == "Hi.\nHi."
    )


@pytest.mark.parametrize(("paragraphs", "story_wins"), [(3, False), (30, True)])
def test_prefers_sufficiently_long_story_over_teaser_in_article_tag(
    paragraphs, story_wins
):
    story = [generate_text(seed, 50) for seed in range(paragraphs)]
    page = f"<article><h1>{TITLE}</h1><p>{SHORT}</p></article><div><p>{'<p>'.join(story)}</div>"
    assert main_text(page) == "\n".join(story if story_wins else [TITLE, SHORT])


@pytest.mark.parametrize(
    "opening",
    ["nav", "aside", "footer", 'div role="banner"', 'div class="comments-open"'],
)
def test_boilerplate_markup_downweights_dense_region_without_excluding_it(opening):
    def build_page(lines, trailing_html=""):
        return f"{LINKS}<{opening}><p>{'<p>'.join(lines)}</{opening.split()[0]}>{trailing_html}"

    story = [generate_text(seed, 50) for seed in range(30)]
    assert main_text(build_page(story)) == "\n".join(story)
    assert main_text(build_page(story[:3])) == ""
    assert main_text(build_page(story, f"<div><h2>{TITLE}</h2>{BODY}</div>")) == ARTICLE


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = '<article><p> a &amp;amp; b\n\t&lt;p&gt; &#x1F600;&nbsp; c<b>a</b>t <a href="/">link</a> </p></article>'
    assert main_text(page) == "a &amp; b <p> 😀 cat link"


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        TAG_STRATEGY
        | st.sampled_from(["text", NOTICE, "<", "<![x[", "<!--", "&#0;", "&#xD800;"]),
        max_size=25,
    )
)
def test_malformed_html_produces_trimmed_lines(parts):
    text = main_text("".join(parts))
    assert text.encode() == b"" or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_job_handles_full_pages_and_edge_cases(spark, corpus):
    lines = [f"line {i}" for i in range(30_000)]
    pages = [
        (1, "u", LAYOUTS["flat page"]),
        (2, None, None),
        (3, "u", ""),
        (4, "u", f"<nav>{NOTICE}</nav>{LINKS}"),
    ]
    pages += [
        (5, "u", "<article><div>" + "<div>".join(lines)),
        (6, "u", "😀 no markup"),
    ]
    texts = [ARTICLE, "", "", "", "\n".join(lines), "😀 no markup"]
    expected = [
        (*page[:2], text, len(text)) for page, text in zip(pages, texts, strict=True)
    ]
    assert values(page_texts(spark, corpus(pages=pages))) == expected
    duplicates_df = make_dataframe(
        spark, pages[-1:] * 2, TABLE_SCHEMAS["pages"]
    ).withColumns({"text": lit(0), "n_chars": lit("old")})
    assert (
        values(extract_main_text(duplicates_df), "text", "n_chars")
        == [("😀 no markup", 11)] * 2
    )
