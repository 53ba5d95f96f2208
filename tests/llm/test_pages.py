"""Visible text of pages. All pages are made up."""

import random
import time

import pytest

from marketlens.llm.pages import extract_text, page_text


@pytest.mark.parametrize("html, text", [
    ("<p>One<p>Two <b>bold</b>\n text", "One\n\nTwo bold text"),
    ("<div>a</div><div>b<br>c</div>", "a\nb\nc"),
    ("<title>t</title><style>p{}</style><script>var t='</p>';</script>x<!-- <p>no -->y", "xy"),
    ("<ul><li>a<li>b<ol><li>c</li><li>d</ol></ul>", "- a\n- b\n  1. c\n  2. d"),
    ("<p hidden>no</p><div style='display: none'>no<p>no</div><p>yes", "yes"),
    ("<table><tr><th>name<th>n<tr><td>longer<td>1</table>after", "name   | n\nlonger | 1\n\nafter"),
    ("<pre>a\n  b</pre>", "a\n  b"),
    ("a &lt;b&gt; &amp; &eacute;", "a <b> & é"),
    ("1 < 2 and <unknown>tag</unknown>", "1 < 2 and tag"),
    ("<dl><dt>t<dd>d</dl>", "t\nd"),
    ("<td>cell</td></p></div>end", "cell\n\nend"),
    ("<a title='x > y'>link</a>", "link"),
    ('<div class="nav hidden md:flex">menu</div><p title="the hidden cost">cost', "menu\n\ncost"),
    ("<p data-x='style=display:none'>a</p><p HIDDEN=''>no</p><p class=x hidden>no</p>", "a"),
    ("<i aria-hidden=true>a</i><i style='color:red; Display:none'>no</i><i hidden/>no</i>", "a"),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>", "x=2"),
    ("a<svg> <title>no</title><defs/><path d='M0'/>no<text>b</text><text>c <tspan>d</tspan></text>"
     "</svg>e", "a b c d e"),
    ("<textarea>\na <b>\n  c</textarea> d", "a <b>\n  c d"),
    ("in <select><option>a<option selected>b &amp; c<option>d</select> now", "in b & c now"),
    ("<select><option disabled>a</option><option>b</option></select>", "b"),
    ("<a href=/o'reilly>Books</a> and more. The publisher's list <b>end</b> tail",
     "Books and more. The publisher's list end tail"),
    ("""<a title = "b>c" data-x=>k</a><i x='never closed>t</i> more""", "kt more"),
    ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
    ("<table><tr><td colspan=2>both<td>c<tr><td>a<td>bb<td>c<tr><td>x<td colspan=2>last</table>",
     "both   | c\na | bb | c\nx | last"),
    ("<select multiple><option>a</option><option>b</option></select>", "a b"),
])
def test_layout(html, text):
    assert page_text(html) == text


def test_many_open_elements_take_little_time():
    start = time.process_time()
    assert page_text("<b>" * 100_000 + "deep" + "</i>" * 100_000) == "deep"
    assert time.process_time() - start < 10


def test_broken_markup_never_fails():
    rng = random.Random(6)
    parts = ["<p>", "</p>", "<table>", "</table>", "<tr>", "<td>", "</td>", "<li>", "<ul>", "</ul>", "<",
             ">", "<div hidden>", "</div>", "<select>", "</select>", "<option>", "<svg>", "</svg>",
             "<text>", "</text>", "<textarea>", "</textarea>", "<pre>", "</pre>", "<script>", "</script>", "\"", "'", "<br>", "&#x0;"]
    for _ in range(3000):
        body = [rng.choice([*parts, f" w{i} "]) for i in range(rng.randint(0, 25))]
        page_text("".join(body))
    assert page_text("<div>" * 3000 + "deep") == "deep"


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<p>a", "x"), (3, "<p>a", "x"), (4, "<p>w</p>" * 20_000, None)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, html string, Text string"))
    assert found.columns == ["page_id", "text"]
    assert sorted((r.page_id, r.text[:3]) for r in found.collect()) == [
        (1, ""), (2, ""), (3, "a"), (3, "a"), (4, "w\n\n")]
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
