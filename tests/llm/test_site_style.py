"""Test article extraction and boilerplate removal on synthetic sites, with or without semantic HTML."""

import html
import math
import re

import pyarrow as pa
import pytest

from bedledger.llm import queries, site_style
from bedledger.llm.site_style import extract_main_text, build_site_style_tree
from bedledger.operators import joins
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import prose, with_conflicting_columns

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
SINGLE_PAGE_CASES = {
    "<p>a &amp; b&nbsp;&#233;&lt;p&gt; &#x1F600;<p> c\n<i>d</i>e<br>f": "a & b\xa0é<p> 😀\n\nc de f",
    "<title>t</title><SCRIPT>s='</p>'</script ><style>p{}</style><!-- <p>c -->x < y": "x < y",
    "<div title='a>b'>one<div>two</div>three<hr>four</div>": "one\n\ntwo\n\nthree\n\nfour",
    "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e<tr><td>f": "a\n\nb\n\nc\n\nd\n\ne\n\nf",
    "<header>site</header><article><header><h1>T</h1></header><p>body <a href=x>link</a></p>"
    "<div class='ad slot-1'>buy</div><form>mail<input></form><p hidden>no</p></article>"
    "<section id=comments><article><p>a much longer remark by a reader</p></article></section>"
    "<div>elsewhere</div>": "T\n\nbody link",
    "<form><div><a href=/>home</a> <a href=/b>more</a></div><div>story</div></form>": "story",
    "<div class=x>an advert</div><div class='part has-sidebar'><h1>T</h1><p>the first part</div>"
    "<div class='part has-sidebar'>more</div><div class=y>a remark": "T\n\nthe first part\n\nmore",
    "<nav>only a menu</nav><footer>and a footer</footer>": "",
    "<p>cut off <b class='x": "cut off",
    f"<p>&#{'0' * 5000}65; &#{'9' * 5000};": "A �",
    "<div>" * 5000 + "deep" + "</span>" * 5000: "deep",
    "<" * 20_000: "<" * 20_000,
}


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        pa.table([*zip(*rows)] or [[], [], []], PAGES_SCHEMA)
    ).coalesce(2)


def generate_line(seed: int, n_words: int = 40) -> str:
    return " ".join(prose(seed, n_words).split())


def test_extracts_exact_article_text_from_sample_pages(spark, corpus_folder):
    expected = []
    for page_id, url, page_html in collect_tuples(
        queries.read(spark, corpus_folder, "pages")
    ):
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(raw).split()) for raw in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.extract_main_content(spark, corpus_folder), expected)


@pytest.mark.parametrize("common_nodes", [site_style.COMMON_NODES, 1])
def test_removing_unmarked_boilerplate_requires_site_style_tree(
    spark, monkeypatch, common_nodes
):
    monkeypatch.setattr(site_style, "COMMON_NODES", common_nodes)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    legal_notice = generate_line(9000, 150)
    shared_line = "A line that every article repeats."

    def render_page(n: int) -> str:
        body = f"<h1>Title {n}</h1><p>{generate_line(n)}</p><p class=x>Follow us!</p><p>{shared_line}</p>"
        return f"<div>Welcome</div><div>{body}</div><div>Tip {n % 3}</div><div>{legal_notice}</div>"

    rows = [
        (n, f"https://{'www.' * (n % 2)}big.test/{n}", render_page(n))
        for n in range(300)
    ]
    rows += [(n, "http://copies.test/", render_page(0)) for n in (300, 301, 302)]
    rows += [(303, "http://alone.test/", render_page(1))]
    texts = dict(
        collect_tuples(
            extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
        )
    )
    assert all(
        texts[n] == f"Title {n}\n\n{generate_line(n)}\n\n{shared_line}"
        for n in range(300)
    )
    assert generate_line(0) in texts[300]
    assert legal_notice in texts[303]


def test_node_importance_matches_hand_computed_values(spark):
    rows = [(1, n % 2, [(7, 10), (100 + n, 30)]) for n in range(4)] + [
        (2, 0, [(7, 10)])
    ]
    schema = "node long, style long, phrases array<struct<phrase: long, size: int>>"
    (node,) = build_site_style_tree(
        spark.createDataFrame(rows, schema).coalesce(1)
    ).collect()
    assert node.content == pytest.approx(1 - 1 / 4 * 3 / 4)
    assert node.presentation == pytest.approx(math.log(2, 4) * (1 - 0.9**2))


def test_handles_malformed_and_adversarial_html_with_null_url(spark):
    pages_df = create_pages_df(
        spark, [(n, None, page_html) for n, page_html in enumerate(SINGLE_PAGE_CASES)]
    )
    actual = collect_tuples(extract_main_text(pages_df).orderBy("page_id"), "text")
    assert [text for (text,) in actual] == list(SINGLE_PAGE_CASES.values())


@pytest.mark.parametrize("count", [7, 0])
def test_handles_edge_case_rows(spark, count):
    long_text = generate_line(1, 100_000)
    url = "http://a.test/"
    rows = [
        (1, url, "<p>twice", "twice"),
        (1, url, "<p>twice", "twice"),
        (1, url, f"<p>{long_text}", long_text),
        (2, url, None, ""),
        (3, "no url", " ", ""),
        (None, None, "😀\x00", "😀\x00"),
        (None, None, None, ""),
    ][:count]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [row[:3] for row in rows])
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert_same_rows(
        extract_main_text(pages_df.withColumn("text", pages_df["url"])), expected
    )
