"""Main text of made-up pages."""

from shelfwise.llm.main_text import blocks, extract, style_tree

FRAME = ('<!DOCTYPE html><html><head><title>t</title><script>var a="</p><p>no";</script></head><body class="has-sidebar">'
         '<header><h2>Site</h2></header><nav><ul><li>Home<li>News</ul></nav><div class="box">Always the same words here</div>{}'
         '<section id="comments"><p>Me too!</p></section><footer>&copy; 2024</footer></body></html>')


def page(k):
    return FRAME.format(f"<article><header><h1>Title {k} &amp; more</h1></header><p>First <b>bold</b>\n  words {k * 7}<br>next"
                        f"<p>x &lt; {k} &eacute;<!-- <p>hidden</p> --><ul><li>one {k}<li>two {k}</ul></article>")


def test_article_remains(spark):
    rows = [(k, f"https://Site.example/{k}", page(k), "x") for k in range(30)]
    rows += [(100, None, None, "x"), (101, "::bad[", "", "x"), (None, "http://b.example", "plain < text", "x"),
             (102, "http://c.example/a", "<p>cut <b>off<p>and <script>never closed <p>", "x"), rows[3]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract(pages).collect()
    assert len(got) == len(rows)
    text = {r.page_id: r.text for r in got}
    assert text[3] == "Title 3 & more\n\nFirst bold words 21 next\n\nx < 3 é\n\none 3\n\ntwo 3"
    assert (text[100], text[101], text[None], text[102]) == ("", "", "plain < text", "cut off\n\nand")
    assert all(r.n_chars == len(r.text) for r in got)
    low = {r.path for r in style_tree(pages).filter("importance < 0.15").collect()}
    assert low == {"/html/body.has.sidebar/div.box"}
    assert extract(pages.limit(0)).count() == 0


def test_blocks_mark_frame_elements():
    assert [("!" in p, t) for p, t in blocks("<div class=ad>Buy</div>text<form>Name</form>")] == [(True, "Buy"), (False, "text"), (True, "Name")]


def test_copies_of_a_page_are_no_frame(spark):
    """Many copies of one article leave it and the titles of the other pages in place."""
    body = "<html><body><div class=box>Same on every page</div><div class=text><h1>{0}</h1><p>First {0}<p>Second {0}<p>Third {0}</div></body></html>"
    rows = [(k, f"http://a.example/{k}", body.format("copied" if k < 900 else f"own {k}")) for k in range(940)]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)).collect()}
    assert got[0] == "copied\n\nFirst copied\n\nSecond copied\n\nThird copied"
    assert got[920] == "own 920\n\nFirst own 920\n\nSecond own 920\n\nThird own 920"


def test_names_alone_remove_no_article():
    kept = lambda page: [t for p, t in blocks(page) if "!" not in p]
    side = '<div class="sidebar">Other news</div>'
    assert kept(f'<div class="layout has-sidebar"><article><p>Long enough</article>{side}</div>') == ["Long enough"]
    assert kept(f'<article class="post comments-open"><p>A text of some length</article>{side}') == ["A text of some length"]
    assert kept(f'<div class="content share"><p>Most of the text of this page</div>{side}<nav>{"Menu " * 50}</nav>') == ["Most of the text of this page"]


def kept(page):
    return [t for p, t in blocks(page) if "!" not in p]


def test_hidden_elements_end_where_they_should():
    for icon in ("<svg-icon>", "<title-bar>", '<svg viewBox="0 0 1 1"/>', "<svg><path d='M0'/></svg>", "<object>", "<select><option>x</select>"):
        assert kept(f"<article><p>One {icon}more<p>Two<p>Three</article>")[-2:] == ["Two", "Three"], icon
    assert kept("<p>One <svg><text>icon</text></svg>more") == ["One more"]


def test_deep_nesting_takes_little_memory():
    found = blocks("<div>" * 50_000 + "<p>deep</p>" + "<nav>Menu</nav>")
    assert [t for p, t in found if "!" not in p] == ["deep"]
    assert max(len(p) for p, _ in found) < 1000


def test_the_same_template_on_few_and_on_many_pages(spark):
    body = "<html><body><div class=box>Same on every page</div><div class=text><h1>{0} {1}</h1><p>First {0} {1}</div></body></html>"
    rows = [(n * 1000 + k, f"http://host{n}.example/{k}", body.format(k, n)) for n in (3, 9, 12, 30) for k in range(n)]
    got = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"{k} {n}\n\nFirst {k} {n}" for n in (3, 9, 12, 30) for k in range(n)}
