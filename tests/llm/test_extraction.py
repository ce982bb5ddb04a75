"""Tests for HTML article extraction. All pages in this file, including notices and reader comments, are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from samplewatch.llm import queries
from samplewatch.llm.extraction import infer_templates, extract
from samplewatch.llm.html_tokens import END, Page, tokenize
from samplewatch.llm.page_template import Template
from tests.llm.corpus import (
    read_input_rows,
    to_sorted_tuples,
    prose,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <tr> <td> <h1> <nav> </nav> <a <!-- <script> < > " = & x'.split()


def extract_article(markup):
    page = tokenize(markup)
    return [page.texts[index] for index in sorted(Template(None).article(page))]


def collect_extracted_texts(pages_df):
    return to_sorted_tuples(
        extract(pages_df, infer_templates(pages_df)).select("page_id", "text")
    )


def make_non_semantic_page(n):
    """Return a page with non-semantic markup and its expected article text. Every fifth article is very short."""
    blocks = [
        prose(n, 5),
        *(prose(100 * n + k, 60 if n % 5 else 2) for k in range(1, 2 + n % 3)),
    ]
    comments = (
        f"<div class=e><div>{prose(n + k, 2)}</div><p>{prose(n * k + 7, 40)}</p></div>"
        for k in range(n % 4)
    )
    markup = (
        f"<div class=a><a href=/>Home</a> | <a href=/{n}>{prose(n, 1)}</a></div>"
        f"<div class=b>{prose(9000 + n, 25)}</div>"
        f"<div id=c-{n}><h1>{blocks[0]}</h1><p>Filed by our desk.</p>{''.join(f'<p>{text}' for text in blocks[1:])}"
        f"<div class=x>Tell a friend about us!</div></div><div class=d>{''.join(comments)}</div>"
        f"<div class=f>{prose(-1, 300)}</div>"
    )
    return markup, "\n\n".join(blocks)


def test_template_finds_articles_missed_by_single_page_extraction(spark):
    pages = [make_non_semantic_page(n) for n in range(20)]
    assert all("\n\n".join(extract_article(markup)) != text for markup, text in pages)
    rows = [
        (n, f"http://{'SITE' if n % 2 else 'site'}.example:80/{n}", markup)
        for n, (markup, _) in enumerate(pages)
    ]
    assert collect_extracted_texts(
        table(spark, rows, PAGES_SCHEMA)
    ) == to_sorted_tuples(enumerate(text for _, text in pages))


def test_infers_nested_classes_and_assigns_content_to_slots(spark, as_if_large):
    def make_page(n):
        items = "".join(
            f"<li><div>Price</div><p>{n}.{k}</p></li>" for k in range(1 + n % 3)
        )
        return f"<h2>Offers</h2><h1>Shop {n}</h1><ul>{items}</ul>"

    pages_df = table(
        spark,
        [(n, "https://shop.example/", make_page(n)) for n in range(6)],
        PAGES_SCHEMA,
    )
    templates_df = infer_templates(pages_df)
    item_class, root_class = sorted(
        templates_df.first().classes, key=lambda entry: len(entry.tokens)
    )
    assert (len(root_class.tokens), root_class.slot, root_class.repeats) == (
        9,
        None,
        False,
    )
    assert (len(item_class.tokens), item_class.slot, item_class.repeats) == (
        7,
        root_class.tokens[6],
        True,
    )
    blocks = extract(pages_df, templates_df).where("page_id = 4").first().blocks
    name_slot = root_class.tokens[4]
    price_slot = item_class.tokens[4]
    assert [block[:2] for block in blocks] == [
        (name_slot, "Shop 4"),
        (price_slot, "4.0"),
        (price_slot, "4.1"),
    ]


@pytest.mark.parametrize(
    "keys, invalid",
    [
        ([1, 3, 4, 3, 4, 2], set()),
        ([1, 3, 2, 4], {1}),
        ([2, 1], {0}),
        ([1, 1, 2, 2], {0}),
    ],
)
def test_classes_must_be_ordered_and_nested(keys, invalid):
    assert (
        Template([{"tokens": [1, 2]}, {"tokens": [3, 4]}]).nest(Page(keys))[1]
        == invalid
    )


def test_keeps_repeated_text_unless_in_valid_template_class(spark):
    def make_page(n, blocks):
        return f"<div class=ad>{prose(n, 5)}</div><article>{''.join(f'<p>{text}</p>' for text in blocks)}</article>"

    duplicate_cases = [("copies", ["One story.", "Told again."])] * 8
    frequent_cases = [
        ("often", [prose(n, 9), *["A common saying."][: n % 4]]) for n in range(8)
    ]
    unordered_cases = [
        ("unordered", [prose(n, 9), *["First.", "Second."][:: (-1) ** n]])
        for n in range(8)
    ]
    cases = list(enumerate(duplicate_cases + frequent_cases + unordered_cases))
    rows = [
        (n, f"https://{host}.example/", make_page(n, blocks))
        for n, (host, blocks) in cases
    ]
    assert collect_extracted_texts(
        table(spark, rows, PAGES_SCHEMA)
    ) == to_sorted_tuples((n, "\n\n".join(blocks)) for n, (_, blocks) in cases)


def test_keeps_full_article_when_host_pages_are_near_duplicates(spark):
    versions = [
        [prose(0, 40), prose(1, 40), f"Update {n}.", prose(2, 40)] for n in range(6)
    ]
    pages = (
        f"<main><p>Welcome.</p><article><p>{'<p>'.join(blocks)}</article></main>"
        for blocks in versions
    )
    rows = [(n, "https://live.example/", markup) for n, markup in enumerate(pages)]
    assert collect_extracted_texts(
        table(spark, rows, PAGES_SCHEMA)
    ) == to_sorted_tuples(enumerate(map("\n\n".join, versions)))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<P>a <b>bold</b>ly\n set &amp;amp; &#233;&lt;p&gt; 1 < 2<br>x<br> <br>y",
            ["a boldly set &amp; é<p> 1 < 2 x", "y"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><p title="a>b">one<!-- <p>no --></p><STYLE>p{}</STYLE>',
            ["one"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x<footer>f</footer></article>",
            ["T", "x"],
        ),
        (
            "<main><p>a<aside>side</aside><form><p>Mail</form><div hidden>h</div><p>b <span class=ad>buy</span></main>",
            ["a", "b"],
        ),
        (
            "<h1>T</h1><div><p>long text</p><ul><li>a<li>b</ul></div><div id=userComments><p>a much longer remark",
            ["T", "long text", "a", "b"],
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>x</p><div class=sidebar>side</div></div></form>",
            ["T", "x"],
        ),
        ("<nav>menu</nav><article></article><footer>foot</footer>", []),
        (
            "<div class=c1><p>far longer aside</div><div class=c2><h1>Title</h1><p>text</div>",
            ["Title", "text"],
        ),
        (
            "<div><p>one<p>aside</div><div><p>the longer<p>text</div><div>advert</div>",
            ["the longer", "text"],
        ),
        (
            "<table><tr><td><a href=/>a</a><td>the first<br><br>and second<td>side</table>",
            ["the first", "and second"],
        ),
        (
            "<div><div>first</div><div><p>second</div></div><div class=x>other</div>",
            ["first", "second"],
        ),
        (
            "<main><p>lead<div class=x><p>the long body</div><div class=y><p>aside</div>",
            ["lead", "the long body"],
        ),
        (
            "<div class=post><div class=x>lead</div><div class=y>the body</div></div><p>aside",
            ["lead", "the body"],
        ),
        ("<p>a <span class=ad><span>buy</span> now</span> b", ["a b"]),
        ("plain text", ["plain text"]),
        ("<p>cut off<a href='", ["cut off"]),
    ],
)
def test_single_page_extraction(markup, blocks):
    assert extract_article(markup) == blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_produces_balanced_tokens(fragments):
    page = tokenize("".join(fragments))
    assert page.kinds.count(END) == sum(kind > END for kind in page.kinds)
    assert Template(None).article(page) <= page.texts.keys()


def test_edge_case_rows(spark):
    paragraphs = [prose(n, 50) for n in range(4000)]
    url = "https://a.example/"
    rows = [
        (1, url, None),
        (2, url, ""),
        (None, None, "<p>x"),
        (4, "no url", "<div>" * 20_000 + "deep"),
    ]
    rows += [(5, url, "<p>".join(paragraphs)), (6, url, "<p>y"), (6, url, "<p>y")]
    rows += [(7, None, "<div id=a>one</div><div id=b>two</div>")]
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (4, "deep"),
        (5, "\n\n".join(paragraphs)),
        (6, "y"),
        (6, "y"),
        (7, "one"),
    ]
    assert collect_extracted_texts(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    ) == to_sorted_tuples(expected)


def test_empty_table(spark):
    assert not collect_extracted_texts(table(spark, [], PAGES_SCHEMA))


def test_report_contains_only_article_element_text(spark, data_dir):
    expected = []
    for page_id, url, markup in read_input_rows(
        spark, data_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(queries.main_text(spark, data_dir)) == to_sorted_tuples(
        expected
    )
