"""Test the suffix array against brute force, and text extraction with and without semantic markup."""

import re
from collections import Counter
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from nearstock.llm.arrays import parent_indices
from nearstock.llm.html_blocks import CHROME, BlockReader
from nearstock.llm.main_text import BoilerplateConfig, extract_main_text
from nearstock.llm.queries import page_texts
from nearstock.llm.suffix_array import count_pages_per_ngram, suffix_array
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.texts import generate_text, read_sample_table, table

SCHEMA = "page_id bigint, url string, html string"


def build_plain_page(site, paragraphs, page_number):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    body = "".join(f"<div>{text}</div>" for text in paragraphs)
    return (
        f"<div><div>{generate_text(3, site)}</div><div>Start</div></div><div>{body}</div>"
        f"<div><div>{generate_text(30, (site, 'notice'))} visitor {page_number}</div><div>{generate_text(12, (site, page_number % 3))}</div></div>"
    )


def build_semantic_page(paragraphs, page_number):
    body = "".join(f"<p>{text}" for text in paragraphs[1:])
    return (
        f"<header>{generate_text(4, -page_number)}</header><article><header><h1>{paragraphs[0]}</h1></header>{body}"
        f"<div>Tell your friends</div></article><div>{generate_text(20, (page_number, 'teaser'))}</div>"
    )


def generate_site_pages():
    for page_id in range(90):
        article = [
            generate_text(5, (page_id, "title")),
            generate_text(60, page_id),
            f"{generate_text(40, -page_id)} {generate_text(8, 'stock phrase')}",
        ]
        if page_id < 60:
            yield (
                page_id,
                f"http://site{page_id % 2}.example.org/{page_id}",
                build_plain_page(page_id % 2, article, page_id),
            ), article
        else:
            article += [generate_text(60, "quoted often")] * (page_id % 4 == 0)
            yield (
                page_id,
                f"http://news.example.org/{page_id}",
                build_semantic_page(article, page_id),
            ), article
    for page_id in range(100, 106):
        yield (
            page_id,
            f"http://mirror.example.org/{page_id}",
            f"<p>{generate_text(50, 'mirrored')}</p>",
        ), [generate_text(50, "mirrored")]
    long_article = [generate_text(50, (i, "long")) for i in range(3000)]
    yield (200, "http://long.example.org/", "<div>".join(long_article)), long_article
    yield from [
        ((201, None, None), []),
        ((202, None, ""), []),
        ((203, "http://empty.example.org", "<nav>menu</nav>"), []),
    ]
    yield from [((None, "no url", "plain &lt;text&gt;"), ["plain <text>"])] * 2


@pytest.mark.parametrize("shard_pages", [1000, 2])
def test_removes_only_site_boilerplate_regardless_of_shard_size(spark, shard_pages):
    pages = list(generate_site_pages())
    result_df = extract_main_text(
        table(spark, SCHEMA, [row for row, _ in pages], text="x", host="x"),
        BoilerplateConfig(shard_pages=shard_pages),
    )
    assert_rows_equal(result_df, [(*row[:2], "\n".join(lines)) for row, lines in pages])
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_same_url_captures_with_null_ids_are_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    articles = [generate_text(40, i) for i in range(300)]
    pages = [
        (None, "http://example.org/", build_plain_page(0, [text], i))
        for i, text in enumerate(articles)
    ]
    result_df = extract_main_text(
        table(spark, SCHEMA, pages), BoilerplateConfig(shard_pages=10)
    )
    rows = result_df.select("text", spark_partition_id().alias("task")).collect()
    assert sorted(row.text for row in rows) == sorted(articles)
    assert max(Counter(row.task for row in rows).values()) < 100


def count_mismatched_pages(spark, pages, config):
    """Count extraction mismatches for ``(html, expected_text)`` pairs placed on a single host."""
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, (html, _) in enumerate(pages)
    ]
    actual = extract_main_text(table(spark, SCHEMA, rows), config).collect()
    assert sorted(row.page_id for row in actual) == list(range(len(pages)))
    return sum(row.text != pages[row.page_id][1] for row in actual)


@pytest.mark.parametrize("adverts, shard_pages", [(60, 2000), (60, 400), (400, 400)])
def test_removes_rotating_adverts_on_large_host_without_semantic_markup(
    spark, adverts, shard_pages
):
    articles = [generate_text(40, i) for i in range(1200)]
    pages = [
        (
            build_plain_page(0, [text, generate_text(12, ("advert", i % adverts))], i),
            text,
        )
        for i, text in enumerate(articles)
    ]
    assert (
        count_mismatched_pages(spark, pages, BoilerplateConfig(shard_pages=shard_pages))
        == 0
    )


@pytest.mark.parametrize("shard_pages", [1000, 10])
def test_page_counts_ignore_duplicates_and_include_semantic_pages(spark, shard_pages):
    advert = generate_text(12, "advert")
    quote = generate_text(30, "quote")
    duplicated_text, quoting_text, plain_text, *other_texts = (
        generate_text(40, i) for i in range(40)
    )
    pages = [
        *[(f"<p>{duplicated_text}<p>{quote}<p>{advert}", f"{duplicated_text}\n{quote}")]
        * 20,
        (f"<p>{quoting_text}<p>{quote}", f"{quoting_text}\n{quote}"),
        (f"<p>{plain_text}<p>{advert}", plain_text),
        (
            f"<article>{other_texts[0]}<p>{advert}</article>",
            f"{other_texts[0]}\n{advert}",
        ),
        *((f"<article>{text}</article>", text) for text in other_texts[1:]),
    ]
    assert (
        count_mismatched_pages(spark, pages, BoilerplateConfig(shard_pages=shard_pages))
        == 0
    )


@pytest.mark.parametrize("repeats", [159, 160])
def test_repeated_article_line_is_counted_exactly_across_shards(spark, repeats):
    repeated_line = generate_text(12, "line")
    pages = []
    for i in range(200):
        lines = [generate_text(40, i), *[repeated_line] * (i < repeats)]
        pages.append(
            (
                f"<article><p>{'<p>'.join(lines)}</article>",
                "\n".join(lines if repeats < 160 else lines[:1]),
            )
        )
    assert count_mismatched_pages(spark, pages, BoilerplateConfig(shard_pages=25)) == 0


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, SCHEMA, [])).count() == 0


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<P>a  <B>b</b>c\n&amp;&nbsp;&#233;&#x1F600;<br>d<p>e",
            ["a bc & é😀", "d", "e"],
        ),
        (
            "<title>t</title><script>if (a<b) x='</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<p title='a>b'>1 < 2 <img alt=\"x>y\"> 3</p><svg/>4", ["1 < 2 3", "4"]),
        ("<div class='ad top'><div>x</div>y</div>z</div></span>w", ["z", "w"]),
        (
            "<body class='sidebar'><div class='has-sidebar download'>a</div><p hidden>b<p style='display: none'>c",
            ["a"],
        ),
        (
            "<ol id=comments><li>x<li>y</ol>a<form><label>b</label></form><p>c<script>never closed",
            ["a", "c"],
        ),
    ],
)
def test_parses_malformed_html_into_blocks(html, expected):
    assert [
        block.text for block in BlockReader().blocks(html) if block.zone != CHROME
    ] == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=5),
    st.integers(1, 6),
)
def test_suffix_array_and_ngram_page_counts_match_brute_force(pages, ngram_size):
    tokens = [token for page in pages for token in page]
    order, _ = suffix_array(np.array(tokens, np.uint64), ngram_size)
    assert [tokens[i : i + ngram_size] for i in order] == sorted(
        tokens[i : i + ngram_size] for i in range(len(tokens))
    )

    expected = Counter(
        ngram
        for page in pages
        for ngram in set(zip(*(page[offset:] for offset in range(ngram_size))))
    )
    starts, counts = count_pages_per_ngram(
        np.array(tokens, np.uint64),
        parent_indices([len(page) for page in pages]),
        ngram_size,
    )
    assert {
        tuple(tokens[i : i + ngram_size]): count for i, count in zip(starts, counts)
    } == expected


def test_query_returns_article_text(spark, large_sample):
    expected = []
    for page in read_sample_table(large_sample, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, large_sample), expected)
