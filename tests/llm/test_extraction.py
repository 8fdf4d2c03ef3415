"""Tests for main text extraction on synthetic pages, and on sample pages checked against their article elements."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citylake.llm import queries
from citylake.llm.extraction import (
    _EDGE_BONUS,
    TokenWeights,
    find_max_score_region,
    extract_main_text,
    label_by_markup,
    fit_token_weights,
)
from citylake.llm.markup import tokenize_html
from tests.support import assert_rows_equal, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string, text string"
LONG_PARAGRAPH = " ".join(["Some sentence of the article."] * 8)
FRAGMENTS = [*"<>/='\" x", "<p", "<a href", "</", "<!--", "<script", "&#", "9" * 5000]

CASES = {
    f"""<title>T</title><script>var t = "</p><p>no";</script><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div id=cookieBanner>{LONG_PARAGRAPH}</div><main><article class="post tag-social"><h1><a href=/a>Title</a></h1>
    <p title="a > b">One&nbsp;&amp;lt; <b>t</b>wo <a href=/b>link</a> 1 < 2<!-- <p>no --><br>Three
    <div class="ad"><div>Buy</div> now</div><p class=share>Share<p>{LONG_PARAGRAPH}<form>Name <input></form><ul><li>a<li>b</ul>
    <p><a href=/c>Next</a> | <a href=/d>Last</a></article><div class=x1>{LONG_PARAGRAPH}</div>
    <section class=comments><article>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</article></section></main><aside>{LONG_PARAGRAPH}</aside><footer>End""": (
        f"Title\nOne &lt; two link 1 < 2\nThree\n{LONG_PARAGRAPH}\na\nb"
    ),
    f"""<div><div><a href=/>Home</a></div><div>Our site</div></div><div><div><h2>Title</h2><p>{LONG_PARAGRAPH}</p><p>Ok.</p></div>
    </div><div><div>Imprint and terms</div></div>""": f"Title\n{LONG_PARAGRAPH}\nOk.",
    f"<BODY class=sidebar><FORM><nav>Menu</nav><ARTICLE><P>{LONG_PARAGRAPH}</ARTICLE></FORM>": LONG_PARAGRAPH,
    f"<article>{f'<p>{LONG_PARAGRAPH}' * 5000}": "\n".join([LONG_PARAGRAPH] * 5000),
    f"<article><header><h1>Title</h1><p>By someone</header><p>{LONG_PARAGRAPH}": f"Title\n{LONG_PARAGRAPH}",
    f"""<div class=header><h1>Site</h1></div><article><div class=entry-header><div><h1>Title</h1></div><p>By someone
    <div class=ad><h1>Buy</h1></div></div><p>{LONG_PARAGRAPH}""": f"Title\n{LONG_PARAGRAPH}",
    f"<article><p>{LONG_PARAGRAPH}<p>* * *<p>{LONG_PARAGRAPH}<p>&euro; &hellip;": f"{LONG_PARAGRAPH}\n* * *\n{LONG_PARAGRAPH}\n€ …",
    f"""<article><p><a href=/>Back</a><p>{LONG_PARAGRAPH}<h2><a href=#two>Part two</a></h2><p><a href=/s>The study</a>.
    <ul><li><p><a href=/x>Other story</a></ul><p><a href=/t>Post</a> <a href=/m>Mail</a><p>{LONG_PARAGRAPH}
    <p><a href=/n>Next story</a>""": f"{LONG_PARAGRAPH}\nPart two\nThe study.\n{LONG_PARAGRAPH}",
    "<nav>Menu</nav><article></article><footer>End</footer>": "",
    "plain\n text <unclosed a='": "plain text",
    "": "",
    None: "",
}

# Synthetic 25-word paragraphs for layouts where the main text is not a single article element.
PARTS = {
    name: [" ".join([f"{name}{i}"] * 25) for i in range(count)]
    for name, count in {
        "story": 32,
        "teaser": 10,
        "post": 6,
        "update": 3,
        "note": 1,
    }.items()
}
LINK_LIST = f"<ul>{'<li><a href=/x>Another story to read</a></li>' * 100}</ul>"
LAYOUTS = {
    "<main><div>{story}</div><article>{teaser}</article></main>": "story teaser",
    "<main><div>{story}</div></main>{links}<article>{teaser}</article>": "story",
    "<article>{teaser}</article>{links}<div>{story}</div>": "story",
    "<div>{note}<article>{update}</article>{story}</div>": "note update story",
    "<main>{story}<article>{update}</article>{note}</main>": "story update note",
    "<article>{post}</article><article>{update}</article><article>{note}</article>": "post update note",
    "<main><div><article>{note}</article></div><div><article>{post}</article></div></main>": "note post",
    "<main>{note}<article>{story}</article></main>": "note story",
    "<article>{story}</article><div>{update}</div>": "story update",
    "<article>{note}{links}{story}</article>": "note story",
}


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=30))
def test_max_score_region_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_score_region(scores)]) == max(sums)


@settings(deadline=None)
@given(
    st.lists(st.integers(-60, 60), max_size=12),
    st.sets(st.integers(0, 11)),
    st.sets(st.integers(0, 11)),
)
def test_max_score_region_with_edge_bonuses_matches_brute_force(scores, starts, ends):
    def score_region(start, stop):
        return (
            sum(scores[start:stop])
            + _EDGE_BONUS * ((start in starts) + (stop - 1 in ends))
            if start < stop
            else 0
        )

    sums = [
        score_region(start, stop)
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    best_region = find_max_score_region(scores, starts, ends)
    assert score_region(best_region.start, best_region.stop) == max(sums)


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_tokenizer_handles_malformed_html(page):
    assert all(
        token.text == " ".join(token.text.split()) for token in tokenize_html(page)
    )


def test_extracts_main_text_across_layouts_with_fitted_weights(table):
    pages_df = table(
        PAGE_SCHEMA,
        *((i, None, page, "x") for i, page in enumerate(CASES)),
        (None, "u", "<p>A", "x"),
    )
    extracted_df = extract_main_text(
        pages_df.union(pages_df), fit_token_weights(label_by_markup(pages_df))
    )
    assert_rows_equal(
        extracted_df,
        [*((i, None, text) for i, text in enumerate(CASES.values())), (None, "u", "A")]
        * 2,
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_selects_main_region_regardless_of_article_tag_placement(table, layout):
    html_parts = {
        name: "".join(f"<p>{block}</p>" for block in blocks)
        for name, blocks in PARTS.items()
    }
    pages_df = table(
        PAGE_SCHEMA, (1, "u", layout.format(links=LINK_LIST, **html_parts), "x")
    )
    expected = [block for name in LAYOUTS[layout].split() for block in PARTS[name]]
    for weights in (TokenWeights(), fit_token_weights(label_by_markup(pages_df))):
        assert extract_main_text(pages_df, weights).first().text.split("\n") == expected


@pytest.mark.parametrize(
    "row",
    ["<td>1</td>", f"<td>1</td>{'<td></td>' * 10}", "<td><div><img src=x></div></td>"],
)
def test_long_html_table_does_not_split_article(table, row):
    page = f"<article><p>{LONG_PARAGRAPH}</p><table>{f'<tr>{row}</tr>' * 300}</table><p>{LONG_PARAGRAPH}</p></article>"
    extracted_df = extract_main_text(
        table(PAGE_SCHEMA, (1, "u", page, "x")), TokenWeights()
    )
    assert extracted_df.first().text.split("\n") == [
        LONG_PARAGRAPH,
        *["1"] * 300 * row.count("1"),
        LONG_PARAGRAPH,
    ]


def test_learns_content_tag_weights_from_labels(table):
    page = f"<div><p>{LONG_PARAGRAPH}</p><table><tr><td>1</td><td>2</td></tr></table></div>"
    main_text = f"{LONG_PARAGRAPH}\n1\n2"
    fitted_weights = fit_token_weights(
        table("html string, main_text string", *[(page, main_text)] * 500, (page, None))
    )
    pages_df = table(PAGE_SCHEMA, (1, "u", page, "x"))
    assert [
        extract_main_text(pages_df, weights).first().text
        for weights in (TokenWeights(), fitted_weights)
    ] == [LONG_PARAGRAPH, main_text]


def test_handles_empty_input(table):
    assert (
        collect_rows(
            extract_main_text(
                table(PAGE_SCHEMA),
                fit_token_weights(label_by_markup(table(PAGE_SCHEMA))),
            )
        )
        == []
    )


def test_extracts_sample_pages_with_and_without_article_tags(spark, table, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    expected = []
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected.append((page["page_id"], page["url"], "\n".join(filter(None, blocks))))
    assert_rows_equal(
        queries.page_texts(spark, data_dir), [(*row, len(row[2])) for row in expected]
    )

    pages_df = table(PAGE_SCHEMA, *((*page.values(), None) for page in pages))
    held_out_df = pages_df.filter("page_id >= 100").selectExpr(
        "page_id", "url", "replace(html, 'article>', 'div>') AS html"
    )
    weights = fit_token_weights(label_by_markup(pages_df.filter("page_id < 100")))
    assert_rows_equal(
        extract_main_text(held_out_df, weights),
        [row for row in expected if row[0] >= 100],
    )
