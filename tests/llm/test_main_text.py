"""Main text of made-up pages."""

from __future__ import annotations

import random

import pytest

from batchguard.llm.main_text import main_text, page_texts, with_main_text

LONG = "A sentence with quite a few words that only an article would have."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("no <b>tags</b> here", "no tags here"),
    ("<nav><a href=/>Home</a></nav><article><h1>T</h1><p>It.</p></article><footer>&copy; x</footer>", "T\nIt."),
    ("<article><p><b>Bold.<br><p>Next &amp; last", "Bold.\nNext & last"),
    ("<div class=ad>" + LONG + "</div><article><p>a<i>b</i>c<br>d \n e</p></article>", "abc d e"),
    ('<script>var t="</p>";</script><article><!-- x --><style>p{}</style><p>One<form>Name</form><p>Two</article>',
     "One\nTwo"),
    ("<article><header><h1>Title</h1></header><p>Body.</p><div class='comments-area'><p>" + LONG + "</div></article>",
     "Title\nBody."),
    ("<article><p>x</p></article><article class=comment><p>" + LONG * 3 + "</p></article>", "x"),
])
def test_articles_without_their_surroundings(html, text):
    assert main_text(html) == text


def test_density_finds_the_text_of_unmarked_pages():
    links = "".join(f"<li><a href=/{i}>Some other page {i}</a>" for i in range(30))
    html = (f"<body class=has-sidebar><header><h1>Site</h1></header><div><ul>{links}</ul></div><div><h1>Title</h1>"
            f"<div><p>{LONG}</p><p>{LONG} <a href=x>More</a></p><ul><li>First<li>Second</ul></div></div>"
            f"<div><a href=a>Imprint</a> <a href=b>Contact</a></div>")
    assert main_text(html) == f"Title\n{LONG}\n{LONG} More\nFirst\nSecond"


def test_broken_and_deep_markup_never_fails():
    rng = random.Random(1)
    parts = ["<p>", "</p>", "<div>", "</div>", "<![CDATA[x]]>", "<![if x]>", "<!x", "<!--", "-->", "<?x", "&am",
             "&#x110000;", "<a href=x>", "</a>", "text", "<table>", "<td>", "<li>", "<", "</", "<script>", "<article>"]
    for _ in range(3000):
        main_text("".join(rng.choices(parts, k=20)))
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert len(main_text("<article>" + "<p>word " * 100_000)) == 5 * 100_000 - 1


def test_pages_table(spark, tmp_path):
    rows = [(1, "u", "<article><p>é</p></article>", "kept"), (1, "u", "<article><p>é</p></article>", "kept"),
            (2, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, page_texts(spark, str(tmp_path)).collect())) == [
        (1, "u", "é", 1), (1, "u", "é", 1), (2, None, "", 0)]
    assert with_main_text(pages.limit(0)).columns == [*pages.columns, "text"]
