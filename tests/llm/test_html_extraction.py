import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.llm import cluster, html_extraction, queries
from crosstally.llm.html_extraction import extract_text, infer_wrappers
from crosstally.llm.main_slots import CURRENT_PAGE, extract_main_text
from crosstally.llm.wrappers import from_json, generalise, page_expression, to_json
from tests.llm.corpora import sorted_rows, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
LEGAL_BOILERPLATE = (
    "All rights in this made-up site are reserved, and nobody is liable for anything that it says. "
    * 8
)
COMMENT_TEMPLATE = "<div class=c><div class=u>{}</div><p>{}</p></div>"
TAG_STRATEGY = st.sampled_from(
    ["<p>", "<h2>", "</h2>", "<ul><li>", "</ul>", "<div>", "</div>"]
)

# Synthetic site layouts. Only the first two identify their sections with semantic tags or descriptive class names.
PAGE_TEMPLATES = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>"
    "{body}<aside>{advert}</aside><section id=comments>{comments}</section></article></main><footer>{legal}</footer>",
    "named": "<div class='page has-sidebar'><div class=top-menu>{menu}</div><div class=post><h1>{title}</h1>"
    "<div class=text>{body}<div class='ad box'>{advert}</div></div></div><div id=sidebar><p>{advert}</div>"
    "<form><p>Write to us<button>Send</button></form></div><div class=cookie-notice>{legal}</div>",
    "opaque": "<div class=q><h1>Site</h1>{menu}</div><div class=w><p>{legal}</div><div class=e><h1>{title}</h1>{body}"
    "<div class=r>Tell your friends</div><div class=t>{menu}</div></div><div class=z><h3>Talk</h3>{comments}</div>",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div><div><p>{legal}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{legal}</table>",
}


def generate_page(rng, layout):
    title = prose(rng, 5)
    paragraphs = [prose(rng, rng.randint(10, 60)) for _ in range(rng.randint(1, 6))]
    comments = (
        COMMENT_TEMPLATE.format(prose(rng, 1), prose(rng, 70))
        for _ in range(rng.randint(0, 5))
    )
    page = PAGE_TEMPLATES[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(
            f"<li><a href=/>{prose(rng, 2)}</a>" for _ in range(rng.randint(3, 6))
        )
        + "</ul>",
        advert=prose(rng, 12),
        comments="".join(comments),
        legal=LEGAL_BOILERPLATE,
    )
    return (
        f"<html><head><title>{title}</title></head><body>{page}</body></html>",
        " ".join([title, *paragraphs]),
    )


def extract_single_page(page):
    return extract_main_text(page_expression(page, CURRENT_PAGE))


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    pages = [
        "<h1>Books</h1><dl><dt>A<dd>1<dt>B<dd>2</dl><p>x",
        "<h1>Books</h1><div>Sale</div><dl><dt>C<dd>3</dl><p>y<p>z",
    ]
    wrapper = reduce(
        generalise,
        (page_expression(page, page_id) for page_id, page in enumerate(pages)),
    )
    assert (
        str(wrapper)
        == "<h1>#constant</>(<div>#constant</>)?<dl>(<dt>#text</><dd>#text</>)+</>(<p>#text</>)+"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<article><p>a<b>b</b>c<br>d &amp;\n&lt;e&gt;&nbsp;&#233;<p>f</article>",
            "abc d & <e> é f",
        ),
        (
            "<article><script>'</p>x'</script><!-- <p>y --><p title='a>b'>1 < 2<style>p{}</STYLE></article>",
            "1 < 2",
        ),
        (
            "<article><h2>a</h2><ul><li>b<li>c</ul><table><tr><td>d<td>e</table><p hidden>f</article>",
            "a b c d e",
        ),
        ("<div class=ad>Buy now</div><article></article><footer>x</footer>", ""),
        (
            "<p>a<span class=adSlot>b<span>c</span>d</span><i hidden>e</i><span class=comment>f</span><b hidden>g",
            "afg",
        ),
        ("<div class=postBody><p>a b c<div class=userComments>d</div></div>", "a b c"),
        (
            "<title>a b c | S</title><h1>S</h1><div><h2>a b c</h2><div><p>d e f g<p>h</div></div>",
            "a b c d e f g h",
        ),
        (
            "<main><h1>a</h1><div class=part><p>b<p>c</div><div class=part><p>d e<p>f</div></main>",
            "a b c d e f",
        ),
        ("<div><h1>a</h1><p>b</p><ul><li>c d e<li>f g</ul></div>", "a b c d e f g"),
        ("only text", "only text"),
        ("<p>cut off <a href='x", "cut off"),
        ("", ""),
    ],
)
def test_extracts_main_text_from_markup(page, expected):
    assert extract_single_page(page) == expected


def test_pathological_pages_preserve_all_text():
    assert extract_single_page("<article>" + "<div>x" * 5000) == " ".join(["x"] * 5000)
    assert extract_single_page("".join(f"<p>{i}" for i in range(50_000))) == " ".join(
        map(str, range(50_000))
    )
    assert extract_single_page("&#" + "9" * 5000 + ";") == "�"


@pytest.mark.parametrize("depth", [60, 80, 1000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    page = "<nav>x</nav><div><h1>a</h1><p>b<div class=ad>x</div><p>c</div><div id=comments><p>x</div><footer>x</footer>"
    assert extract_single_page("<div>" * depth + page) == "a b c"
    assert (
        extract_single_page(
            "<div>" * depth
            + "<article><p>a<aside>"
            + "<div>x" * depth
            + "</aside><p>b</article><p>x"
        )
        == "a b"
    )
    nested_page = "<div>" * depth + "<p>a" + "<div class=reply>x" * depth
    wrapper = from_json(to_json(page_expression(nested_page + "<p>x", 1)))
    assert (
        extract_main_text(
            generalise(wrapper, page_expression(nested_page, CURRENT_PAGE))
        )
        == "a"
    )


def test_deeply_nested_end_tags_do_not_close_article():
    nested_divs = "<div>" * 200 + "c" + "</div>" * 200
    assert (
        extract_single_page(
            f"<div class=post><h1>a</h1><p>b</p>{nested_divs}<p>d</p></div>"
        )
        == "a b c d"
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TAG_STRATEGY), min_size=1))
def test_alignment_preserves_all_article_text_in_order(tag_lists):
    pages = [
        [f"{tag}{page_id}.{i}" for i, tag in enumerate(tags)]
        for page_id, tags in enumerate(tag_lists)
    ]
    wrapper = reduce(
        generalise,
        (
            page_expression(f"<article>{''.join(parts)}", CURRENT_PAGE)
            for parts in pages
        ),
    )
    actual = extract_main_text(wrapper).split()
    assert [text for text in actual if text.startswith("0.")] == [
        f"0.{i}" for i in range(len(tag_lists[0]))
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_extracts_articles_from_multiple_hosts(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(html_extraction, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(cluster, "MIN_ROWS_PER_LANE", 5)
    rng = random.Random(broadcast_bytes)
    cases = [
        (f"https://{name}.example/{n}", *generate_page(rng, name))
        for name in PAGE_TEMPLATES
        for n in range(30)
    ]
    cases += [cases[70]] * 20 + [("https://copies.example/", *cases[0][1:])] * 5
    cases += [
        (None, *cases[1][1:]),
        ("no url", *cases[31][1:]),
        (cases[0][0], None, ""),
        (None, None, ""),
    ]
    rows = [(i % 170 or None, *case) for i, case in enumerate(cases)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA)
    )
    actual = extract_text(pages_df, infer_wrappers(pages_df)).collect()
    assert sorted_rows(actual) == sorted_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def create_single_host_pages(spark, cases):
    rows = [
        (page_id, f"https://large.example/{page_id}", page)
        for page_id, (page, _) in enumerate(cases)
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def extract_articles(pages_df):
    return [
        row.text
        for row in sorted(extract_text(pages_df, infer_wrappers(pages_df)).collect())
    ]


@pytest.mark.parametrize("rare", ["opaque", "named"])
def test_infers_template_for_rare_layout_on_large_host(spark, rare):
    rng = random.Random(1)
    cases = [generate_page(rng, layout) for layout in ["semantic"] * 600 + [rare] * 4]
    assert extract_articles(create_single_host_pages(spark, cases)) == [
        text for _, text in cases
    ]


def test_duplicate_pages_do_not_skew_wrapper_inference(spark):
    rng = random.Random(2)
    cases = [generate_page(rng, "opaque")] * 600 + [
        generate_page(rng, "opaque") for _ in range(2)
    ]
    assert extract_articles(create_single_host_pages(spark, cases)) == [
        text for _, text in cases
    ]


def test_counts_distinct_pages_once_regardless_of_partitioning(spark, monkeypatch):
    rng = random.Random(3)
    pages_df = create_single_host_pages(
        spark, [generate_page(rng, layout) for layout in list(PAGE_TEMPLATES) * 20] * 2
    )
    (wrapper_row,) = infer_wrappers(pages_df).collect()
    assert from_json(wrapper_row.wrapper).seen == 100
    monkeypatch.setattr(html_extraction, "BITS_PER_MERGE", 3)
    assert infer_wrappers(pages_df.repartition(3)).collect() == [wrapper_row]


def test_wrapper_size_is_bounded_across_block_orderings(spark):
    rng, cases = random.Random(4), []
    for _ in range(1000):
        blocks = [
            (tag, prose(rng, 8))
            for tag in rng.choices(["p", "p", "h2", "h3", "pre"], k=rng.randint(3, 25))
        ]
        page = "<article>" + "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        cases.append((page, " ".join(text for _, text in blocks)))
    pages_df = create_single_host_pages(spark, cases)
    assert infer_wrappers(pages_df).first().expression.count("#text") < 100
    assert extract_articles(pages_df) == [text for _, text in cases]


def test_repeats_within_page_do_not_count_as_additional_pages():
    template = "<article><p>{}</p>" + "<div>again</div>" * 3 + "{}</article>"
    pages = [
        template.format("a", ""),
        template.format("b", "<p>c"),
        template.format("a", ""),
    ]
    wrapper = from_json(
        to_json(generalise(page_expression(pages[1], 1), page_expression(pages[2], 2)))
    )
    assert (
        extract_main_text(generalise(wrapper, page_expression(pages[0], CURRENT_PAGE)))
        == "a again again again"
    )


def test_empty_table(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert extract_text(pages_df, infer_wrappers(pages_df)).collect() == []


def test_query_returns_article_element_text(spark, sample_dir, sample_rows):
    def get_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = sample_rows("pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert sorted_rows(
        queries.html_extraction(spark, sample_dir).collect()
    ) == sorted_rows(expected)
