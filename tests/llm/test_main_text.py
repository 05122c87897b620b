"""Main text of web pages: block rules, held-out pages and layouts the model was not trained on."""

from __future__ import annotations

from factorlens.llm.labelled_pages import labelled_pages
from factorlens.llm.main_text import default_model, extract_main_text, train
from factorlens.llm.page_blocks import page_blocks

#: made-up pages in layouts of their own; main text is in capitals
LAYOUTS = [
    """<body class="home"><div id="cookie-consent"><p>We use cookies. Accept them all?</p><button>Fine</button></div>
    <header class="site-header"><div>The Daily</div><nav><a href="/">Home</a> <a href="/s">Sport</a></nav></header>
    <main id="main"><article class="post"><h1>A TITLE</h1><p>FIRST PARAGRAPH, WITH <a href="/l">A LINK</a> IN IT.</p>
    <div class="advert">Buy this now, it is cheap and good.</div><p>SECOND.</p><ul><li>ITEM ONE<li>ITEM TWO</ul>
    <form class="newsletter"><label>Your mail</label><input></form>
    <section id="comments"><h3>2 comments</h3><p>I liked this article a lot, thanks for writing it down.</p></section></article></main>
    <aside><h3>Read on</h3><a href="/2">Another story</a></aside><footer>&copy; The Daily. All rights reserved.</footer>""",
    """<table><tr><td class="menu"><a href="/a">One</a><br><a href="/b">Two</a></td><td class="content"><h2>HEADING</h2>
    <p>PLAIN TEXT &amp; MORE OF IT, LONG ENOUGH TO READ.<p>UNCLOSED PARAGRAPH<br>WITH A BREAK</td></tr></table>
    <div class="footer">Imprint</div>""",
    """<nav>Menu</nav><div class="ad">Sale</div><article><h1>SHORT</h1><p>A.</p><p>B</p></article><footer>Bye""",
]


def test_blocks_follow_html():
    html = """a<script>var x = "<p>no</p>"</script><b>b</b>c&nbsp;&#233;<br>d<p> e\n\tf <p>g<style/>p{}</style><!-- h --><div>i</div>j<noscript>k</noscript><p"""
    assert [b.text for b in page_blocks(html)] == ["abc é d", "e f", "g", "i", "j"]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p>") == []
    deep = "<div class=x>" * 20_000 + "end"
    assert [b.text for b in page_blocks(deep)] == ["end"]


def test_layouts_of_their_own():
    for html in LAYOUTS:
        blocks = page_blocks(html)
        assert default_model().main_blocks(blocks) == [b.text for b in blocks if b.text == b.text.upper() and any(c.isalpha() for c in b.text)]


def test_held_out_pages_and_small_samples():
    right = total = 0
    for html, main in labelled_pages(300, seed=31):
        blocks, wanted = page_blocks(html), {" ".join(t.split()) for t in main}
        found = set(default_model().main_blocks(blocks))
        right += sum((b.text in found) == (b.text in wanted) for b in blocks)
        total += len(blocks)
    assert right / total > 0.98
    tiny = train([("<div class=left>x</div><p>y</p>", ["y"])] * 3)
    assert tiny.main_blocks(page_blocks("<div class=left>a</div><p>b</p>")) == ["b"]


def test_every_page_gets_its_text(spark):
    long = "word " * 300_000
    rows = [(1, LAYOUTS[2], "u", 0), (1, LAYOUTS[2], "u", 0), (None, None, None, 0), (4, "", "u", 0), (5, f"<nav>n</nav><article><p>{long}</p></article>", "u", 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, url string, text int")
    got = [tuple(r) for r in extract_main_text(pages, ["page_id", "url"]).collect()]
    short = "SHORT\n\nA.\n\nB"
    assert sorted(got, key=str) == sorted([(1, "u", short)] * 2 + [(None, None, ""), (4, "u", ""), (5, "u", long.strip())], key=str)
    assert extract_main_text(pages.limit(0), ["page_id"]).collect() == []
