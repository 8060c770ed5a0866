import time

from feedkeeper.llm import pages


def text_of(html, template=()):
    return pages.read_page(html, template)[0]


def test_blocks_white_space_and_references():
    html = "<html><head><title>t</title></head><body><h1>A &amp; B</h1><p>one <b>tw</b>o\n\n three<br>four<p>five</p>six<ul><li>a<li>b</ul></body></html>"
    assert text_of(html) == ["A & B", "one two three four", "five", "six", "a", "b"]


def test_furniture_goes_wherever_it_stands():
    html = """<header>h</header><nav><ul><li>menu</li></ul></nav><div role="navigation">n</div><article><header><h1>Title</h1></header>
    <p>Text</p><div class="ad-box">buy</div><aside>more</aside><form>mail <input name=x></form><section id="comments"><p>me too</p></section>
    <p>End</p></article><div class='cookie-notice'>ok?</div><script>if (a > b) { "</p>" }</script><!-- <p>no</p> --><footer>f</footer>"""
    assert text_of(html) == ["Title", "Text", "End"]


def test_layout_names_are_no_furniture():
    for name in ("content has-sidebar", "no-comments", "with-menu", "search-results"):
        assert text_of(f'<div class="{name}"><p>Text</p><article>More</article></div>') == ["Text", "More"]
    for name in ("sidebar", "main-menu", "ad-box", "x cookie-notice", "ad_slot_3", "related-posts"):
        assert text_of(f'<p>Text</p><div class="{name}"><p>no</p></div>') == ["Text"]


def test_what_holds_the_article_is_no_furniture():
    assert text_of('<div class="sidebar"><div id="menu"><p>a</p><main>Text</main></div></div><div class="ad">no</div>') == ["a", "Text"]
    assert text_of("<form><article>Text</article></form><aside><article>no</article></aside>") == ["Text"]
    assert text_of('<article>Text</article><div id="comments"><article>no</article></div>') == ["Text"]


def test_broken_and_empty_pages():
    assert text_of("") == [] and text_of("plain text") == ["plain text"]
    assert text_of("<p>a<div>b</span></p>c <p") == ["a", "b", "c <p"]
    assert text_of("<p title='x > y'>a</p><!-- open <p>b") == ["a"]


def test_what_a_site_repeats_is_its_template(spark):
    page = lambda i: f"<body><div><b>Shop of things</b></div><div>Only on {i}</div><p>Call us</p></body>"
    rows = [(i, f"http://a.example/{i}", page(i), 1) for i in range(6)] + [(9, "http://b.example/", page(9), 1), (10, None, None, 1)]
    rows += [(20 + i, f"http://c.example/{i}", "<div>same page</div>", 1) for i in range(8)]
    rows += [(40 + i, f"http://d.example/{i}", f"<article><p>shared words</p><p>{i}</p></article>", 1) for i in range(8)]
    found = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    assert [found[i] for i in range(6)] == [f"Only on {i}" for i in range(6)]
    assert found[9] == "Shop of things\n\nOnly on 9\n\nCall us" and found[10] == ""
    assert {found[20 + i] for i in range(8)} == {"same page"}  # copies of one page are no template
    assert found[41] == "shared words\n\n1"  # nor is what articles have in common


def test_text_that_some_pages_of_a_large_host_share_is_kept(spark):
    page = lambda i: f"<body><div>All our shops</div><div><p>Quote {i % 10}</p><p>Only on {i}</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(80)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Quote {i % 10}\n\nOnly on {i}" for i in range(80)}


def test_no_pages(spark):
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_time_grows_with_the_length_of_broken_pages():
    """Made-up pages that would take hours if every tag were searched for up to the end of the page."""
    size = 1 << 20
    broken = [
        "<a " * (size // 3),
        '<a ">" ' * (size // 7),
        "<div>" * (size // 10) + "</b></section>" * (size // 28),
        "<nav>" + "<article>" * (size // 9),
        "<div class=ad><article>" * (size // 23),
        "<!-- " * (size // 5),
        "<script>" * (size // 8),
    ]
    for html in broken:
        began = time.process_time()
        text_of(html)
        assert time.process_time() - began < 20, html[:40]


def test_what_is_never_closed():
    assert text_of("<p>a</p>b <!-- c") == ["a", "b"] and text_of("<p>a</p><script>b") == ["a"]
    assert text_of('<p>a</p><a href="x>b</a><p>c</p>') == ["a", "b", "c"]
    assert text_of("<p>a</p><style>b > c") == ["a"] and text_of("a <!-- b > c") == ["a"]


def test_names_that_mean_text_inside_an_article():
    assert text_of('<article><section id="menu"><p>Soup</p></section><div class="ad">buy</div></article>') == ["Soup"]
    assert text_of('<p>Text</p><div id="menu">a</div><div class="legal">Imprint</div><div class="site-info">b</div><div id="top-bar">c</div>') == ["Text"]
