"""Text extraction on small invented pages of one template."""

from __future__ import annotations

import pytest

from ridecast.llm.html_text import extract_texts, induce_wrapper, match_trees, parse, read_page

# An invented template with everything that is not the article.
PAGE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body><header><a href="/">Home</a></header>'
    '<nav><ul><li>A{0}<li>B</ul></nav><div class="ad">Buy {0}</div><div id="cookie-notice">We use</div><{1}><h1>Title {0}</h1><p><b>First &amp;\n line {0}<br>more'
    "<p>Second&nbsp;{0} &lt;x&gt;<ul><li>one<li>two</ul><form>Mail <input></form><aside>See also</aside><div class='comments'><p>Nice</div></{1}>"
    "<aside>Side</aside><footer>&copy; {0}</footer></body></html>"
)


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_article_is_found_without_its_surroundings(spark, tag):
    rows = [(i, f"http://a.example/{i}", PAGE.format(f"word{i} " * (i + 3), tag)) for i in range(12)]
    rows += [(50, None, None), (51, "http://b.example", ""), (52, "http://b.example", "plain & text"), (53, "http://c.example/", "<p>a<p>b<!-- c")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in extract_texts(pages).collect()}
    for i in range(12):
        w = " ".join([f"word{i}"] * (i + 3))
        assert got[i] == f"Title {w}\n\nFirst & line {w} more\n\nSecond {w} <x>\n\none\n\ntwo"
    assert [got[i] for i in range(50, 54)] == ["", "", "plain & text", "a\n\nb"]
    assert extract_texts(pages.limit(0)).count() == 0


def test_matching_aligns_equal_frames():
    a, b = parse("<div><p>x</p><ul></ul><p>y</p></div>"), parse("<div><p>z</p><p>w</p></div>")
    assert match_trees(a, b)[0] == 4
    pages = [PAGE.format(i, "div") for i in ("one " * 20, "two " * 30, "three " * 9)]
    assert induce_wrapper(pages) == "html/body/div"
    assert read_page("<article>" * 3000 + "deep", "") == "deep"
