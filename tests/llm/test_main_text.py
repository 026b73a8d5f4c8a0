"""Tests for main text extraction. All pages are synthetic, and some have deliberately malformed HTML."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarn.llm import jobs, main_text
from tarn.llm.html_blocks import FURNITURE, extract_text_blocks
from tarn.llm.main_text import TemplateRule, extract_main_text
from tarn.llm.shard_totals import ShardedComputation
from tarn.llm.suffix_array import RepeatedSubstrings, build_suffix_array
from tarn.llm.tables import PAGES
from tests.datasets import read_rows
from tests.llm.corpus import table, text
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 4))
@settings(max_examples=150, deadline=None, database=None)
def test_suffix_array_and_repeated_substrings_match_brute_force(tokens, length):
    values = np.array(tokens, np.uint64)
    doc_ids = np.arange(len(tokens)) // 10
    assert build_suffix_array(values).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )

    windows = [
        tokens[start : start + length] for start in range(len(tokens) - length + 1)
    ]
    expected = np.zeros(len(tokens), int)
    for start, window in enumerate(windows):
        if windows.count(window) > 1:
            doc_frequency = len(
                {
                    doc_ids[offset]
                    for offset, other in enumerate(windows)
                    if other == window
                }
                - {1}
            )
            expected[start : start + length] = np.maximum(
                expected[start : start + length], doc_frequency
            )
    assert (
        RepeatedSubstrings(values, length).support(doc_ids, np.arange(4) != 1).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;lt; b&#33;<p>un<b>broken<br>line\n two</p>x < y",
            ["a &lt; b!", "unbroken line two", "x < y"],
        ),
        (
            '<title>t</title><SCRIPT>"</p>"</script><!-- <p>c --><p title="a>b">kept<style>p{',
            ["kept"],
        ),
        (
            "<header>site</header><div>other</div><article><header><h1>T</h1></header>body</article>",
            ["T", "body"],
        ),
        (
            '<article><p>a <span class="ad">buy</span>b<div id="comments"><article>no</article></div><p>c',
            ["a b", "c"],
        ),
        (
            '<body class="sidebar"><form><main><p>a<button>Send</button></main></form>',
            ["a"],
        ),
        (
            '<ul><li><a href="/">Home</a><li>item with <a href="/x">link</a></ul><p hidden>h',
            ["item with link"],
        ),
        (
            '<div class="has-sidebar heading"><table><tr><td>1<td>2<tr><td>3</table></div></div>4',
            ["1", "2", "3", "4"],
        ),
        ("<div>" * 5000 + "deep" + "</i>" * 5000 + "<a href='" + "<" * 5000, ["deep"]),
        ('<article class="post category-social tag-ads">kept</article>', ["kept"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(10),
)
def test_extracts_text_blocks(page, expected):
    assert [
        block.text for block in extract_text_blocks(page) if block.role != FURNITURE
    ] == expected


@pytest.mark.parametrize("wrapper", ["form", 'div class="layout sidebar-left"'])
@pytest.mark.parametrize("container", ["article", "div"])
def test_full_page_wrapper_is_not_boilerplate(wrapper, container):
    def extract_content(page):
        return [
            block.text for block in extract_text_blocks(page) if block.role != FURNITURE
        ]

    article_html = f"<{container}><h1>Title</h1><p>{text('story', 60)}</{container}>"
    boilerplate = f"<nav>Home</nav><div class=sidebar><p>{text('teaser', 30)}</div>"
    assert extract_content(f"<{wrapper}>{boilerplate}{article_html}") == [
        "Title",
        text("story", 60),
    ]
    assert extract_content(f"<article>Short</article><{wrapper}>{article_html}") == [
        "Short"
    ]
    assert extract_content(f"<{wrapper}><h1>Sign in</h1><p>Forgot your password?") == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for row in read_rows(PAGES, sample_dir):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        article = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((row["page_id"], row["url"], article, len(article)))
    assert_same_rows(
        jobs.html_extraction(spark, sample_dir).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("shard_bytes", "listed_hosts"), [(1 << 22, 9), (50_000, 9), (50_000, 0)]
)
def test_detects_template_from_repetition_alone(
    spark, monkeypatch, shard_bytes, listed_hosts
):
    """A third of the pages duplicate one article, a fifth quote the same sentence, and three ads rotate across pages."""
    monkeypatch.setattr(main_text, "_MAX_LISTED_HOSTS", listed_hosts)
    pages, expected = [], []
    for page_id in range(120):
        seed = page_id if page_id % 3 else "copied"
        article = [
            text(("title", seed), 5),
            f"{text(seed, 40)} v{page_id % 9}",
            text((seed, 2), 30),
        ]
        article += [text("quoted", 12)] * (page_id % 5 == 0)
        advert = text(("advert", page_id // 3 % 3), 10)
        boilerplate = (
            f"<div>Home</div><div>{text('menu', 15)}</div><div class=x>{advert}</div>"
        )
        page = f"{boilerplate}<div><p>{'<p>'.join(article)}</div><div>{text('legal', 20)} page {page_id}</div>"
        pages.append(
            (page_id, f"https://{'WWW.' * (page_id % 2)}site.example/{page_id}", page)
        )
        expected.append((page_id, "\n\n".join(article), 4))
    pages.append((-1, "http://other.example/", f"<div>{text('menu', 15)}</div>"))

    result_df = extract_main_text(
        table(spark, pages, SCHEMA), TemplateRule(trust_markup=False), shard_bytes
    )
    assert_same_rows(
        result_df.select("page_id", "text", "template_blocks"),
        [*expected, (-1, text("menu", 15), 0)],
    )


def test_removes_unmarked_comments_and_teasers_even_when_longer_than_article(spark):
    pages, expected = [], []
    for n in range(6):
        title, lead, item = (text((n, part), 8) for part in range(3))
        first, last = (text((n, part), 40 if n else 8) for part in ("first", "last"))
        body = f"<div class=b><p>{first}<ul><li>{item}</ul></div><div>Advertisement</div><div class=b><p>{last}</div>"
        comments = "".join(
            f"<div class=q><p>{text((n, 'comment', k), 30)}</div>" for k in range(9)
        )
        page = f"<div class=t>{text((n, 'teaser'), 20)}</div><h1>{title}</h1><div class=l>{lead}</div>{body}{comments}"
        pages.append((n, "http://a.example", page))
        expected.append((n, "\n\n".join([title, lead, first, item, last])))
    assert_same_rows(
        extract_main_text(table(spark, pages, SCHEMA)).select("page_id", "text"),
        expected,
    )


def test_removes_notice_repeated_in_every_article(spark):
    pages = [
        (
            n,
            "http://a.example",
            f"<article><p>{text(n, 30)}<p>{text((n, 2), 9)}<p>Join us!",
        )
        for n in range(4)
    ]
    result_df = extract_main_text(table(spark, pages, SCHEMA)).select("page_id", "text")
    assert_same_rows(
        result_df, [(n, f"{text(n, 30)}\n\n{text((n, 2), 9)}") for n in range(4)]
    )


@pytest.mark.parametrize("listed_hosts", [9, 0])
def test_small_shards_match_unsharded_result(spark, monkeypatch, listed_hosts):
    """One host has duplicate articles and a notice in every article; the other rotates six ads across its pages."""
    monkeypatch.setattr(main_text, "_MAX_LISTED_HOSTS", listed_hosts)
    script = f"<script>{'x' * 3000}</script>"
    pages = [(-1, "http://a.example", None)]
    expected = [(-1, "", 0)]
    for n in range(12):
        paragraphs_a = [text((min(n, 6), part), 30) for part in range(2)]
        pages.append(
            (
                n,
                "http://a.example",
                f"{script}<article><p>{'<p>'.join(paragraphs_a)}<p>Join us!",
            )
        )
        paragraphs_b = [text((n, "own", part), 40 if n else 8) for part in range(2)]
        boilerplate = f"<div class=x>{text(('advert', n % 6), 10)}</div><div class=q><p>{text((n, 'comment'), 30)}</div>"
        pages.append(
            (
                100 + n,
                "http://b.example",
                f"{script}<div class=b><p>{'<p>'.join(paragraphs_b)}</div>{boilerplate}",
            )
        )
        expected += [
            (n, "\n\n".join(paragraphs_a), 1),
            (100 + n, "\n\n".join(paragraphs_b), 1),
        ]
    result_df = extract_main_text(table(spark, pages, SCHEMA), shard_bytes=4000)
    assert_same_rows(result_df.select("page_id", "text", "template_blocks"), expected)


def test_sharded_host_shuffles_fewer_bytes_than_its_text_size(spark, monkeypatch):
    shuffled_bytes = spark.sparkContext.accumulator(0)

    def parse_spy(batches, original_parse=main_text._parse):
        for batch in original_parse(batches):
            shuffled_bytes.add(batch["text"].nbytes)
            yield batch

    def answer_spy(
        computation, step, requests, original_answer=ShardedComputation._answer
    ):
        shuffled_bytes.add(requests["keys"].nbytes)
        return original_answer(computation, step, requests)

    monkeypatch.setattr(main_text, "_parse", parse_spy)
    monkeypatch.setattr(ShardedComputation, "_answer", answer_spy)
    articles = [(n, text(n, 1000)) for n in range(60)]
    pages = [
        (n, "http://a.example", f"<article><p>{article}<p>{text('notice', 20)}")
        for n, article in articles
    ]
    text_size = sum(len(article) for _, article in articles)
    result_df = extract_main_text(
        table(spark, pages, SCHEMA), shard_bytes=text_size // 6
    )
    assert_same_rows(result_df.select("page_id", "text"), articles)
    assert shuffled_bytes.value < text_size


def test_pages_without_id_or_host_stay_separate_and_duplicates_are_parsed_once(
    spark, monkeypatch
):
    parsed_count = spark.sparkContext.accumulator(0)

    def parse_spy(batches, original_parse=main_text._parse):
        for batch in original_parse(batches):
            parsed_count.add(len(batch))
            yield batch

    monkeypatch.setattr(main_text, "_parse", parse_spy)
    articles = [(None, None, [text("shared", 20), text(n, 30)]) for n in range(6)]
    articles += [(1, "http://a.example", [text("repeated", 30)])] * 2000
    pages_df = table(
        spark,
        [(page_id, url, "<p>".join(blocks)) for page_id, url, blocks in articles],
        SCHEMA,
    )
    result_df = extract_main_text(pages_df).select("page_id", "url", "text")
    assert_same_rows(
        result_df,
        [(page_id, url, "\n\n".join(blocks)) for page_id, url, blocks in articles],
    )
    assert parsed_count.value == 7


def test_handles_edge_case_rows(spark):
    long_text = text("long", 150_000)
    article = text("story", 50)
    cases = [
        (1, "http://a.example", None, ""),
        (2, "http://a.example", "<p> </p>", ""),
        (None, None, "plain", "plain"),
        (3, "", f"<p>{long_text}", long_text),
        *[(4, "http://b.example", f"<nav>menu</nav>{article}", article)] * 2,
        (
            5,
            "http://b.example",
            f"<nav>menu</nav>{article} edited",
            f"{article} edited",
        ),
        (6, "http://b.example", "", ""),
    ]
    pages_df = table(
        spark,
        [(*case[:3], "mine", 7) for case in cases],
        f"{SCHEMA}, text string, shard int",
    )
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "url", "text"),
        [case[:2] + case[3:] for case in cases],
    )
    assert extract_main_text(table(spark, [], SCHEMA)).collect() == []


def test_state_classes_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = """<div class="page menu-open"><ul class="menu menu-open"><li>Home</ul>
        <article class="post comments-open ad-free">
        <h2 id="market-share">Market share</h2><h3 class="share">Tell a friend</h3>
        <pre>x = 1 <span class="token comment"># one</span><button>Copy</button></pre>
        <p>The end.<span class="comments">3 replies</span></p></article></div>"""
    content_blocks = [
        block.text for block in extract_text_blocks(page) if block.role != FURNITURE
    ]
    assert content_blocks == ["Market share", "x = 1 # one", "The end."]
