from helpers import frame, prose

from orderlens.llm.main_text import Page, extract_main_text


def text_of(source, template=()):
    return Page(source).text(set(template))


def test_single_pages():
    assert text_of("") == "" and text_of("plain &lt;b&gt; text") == "plain <b> text"
    assert text_of("<p>one<p>two<b>bold</b>er<br>line</p>&eacute;&#x41;&nbsp;end") == "one twobolder line éA end"
    assert text_of('<nav>m</nav><header>h</header><article><header><h1>T</h1></header><p title="a>b">x</p><form>f</form><aside>s</aside></article><footer>f</footer>') == "T x"
    assert text_of('<script>if (a<b) "</p>"</script><style>p{}</style><div class="cookie-notice">c</div><div id=comments><p>c</p></div><div class="story">s</div>') == "s"
    assert text_of("<div><p>cut off <b>here") == "cut off here" and text_of("<!-- <p>no</p> -->yes<!-- open") == "yes"
    assert text_of("a < b <3 > c") == "a < b <3 > c" and text_of("<div>" * 20_000 + "deep") == "deep"


def test_names_within_articles():
    """Words that mark a menu elsewhere are ordinary names within an article."""
    inside = '<div class="social science">a</div><p class="search results">b</p><section id="related-work">c</section>'
    assert text_of(f"<article>{inside}</article>") == "a b c" and text_of(f"<div>{inside}</div>") == ""
    assert text_of('<article>a<nav>m</nav><div class="wide ad">x</div><section id=comments><p>Nice!</p></section></article>') == "a"


def test_recurring_boxes_within_main_and_articles(spark):
    """Two sites without telling names: boxes that recur go, shared paragraphs and articles published again stay."""
    box = "<div class='b7'><p>Read our letters</p></div>"
    quote = "<p>To be, or not to be</p>"
    twice = f"<article><section>{prose(900, 30)}</section><section>{prose(901, 30)}</section></article>"
    rows = [(i, f"http://a.example/{i}", f"<main>{box}<div>{prose(i, 20)}{quote}</div><ul><li>Top</ul></main>") for i in range(8)]
    rows += [(10 + i, f"http://b.example/{i}", f"<article><div>{prose(i, 20)}{quote}{box}</div></article>") for i in range(8)]
    rows += [(20 + i, f"http://c.example/{i}", f"<p>Page {i}</p>{twice}") for i in range(8)]
    got = {r.page_id: r.text for r in extract_main_text(frame(spark, rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i] == got[10 + i] == f"{prose(i, 20)} To be, or not to be"
        assert got[20 + i] == f"Page {i} {prose(900, 30)} {prose(901, 30)}"


def test_what_a_site_repeats_is_removed(spark):
    page = lambda i, host: f"<div><span>Our shop</span></div><div><p>{prose(i, 30)}</p></div><article>Said twice</article><div>Call {host} now</div>"
    rows = [(i, f"http://{h}/p/{i}", page(i, h), "x") for i, h in enumerate(["a.example", "b.example"] * 20)]
    rows += [(100, "http://c.example/", page(100, "c"), "x"), (101, None, None, "x"), (102, "http://a.example/e", "", "x")]
    rows += [(200 + i, "http://d.example/", "<div>The same page</div>", "x") for i in range(30)]
    got = {r.page_id: r.text for r in extract_main_text(frame(spark, rows, "page_id long, url string, html string, text string")).collect()}
    assert all(got[i] == f"{prose(i, 30)} Said twice" for i in range(40))
    assert got[100] == f"Our shop {prose(100, 30)} Said twice Call c now" and got[101] == got[102] == ""
    assert got[200] == "The same page" and len(got) == len(rows)
    assert extract_main_text(frame(spark, [], "page_id long, url string, html string")).collect() == []


def test_large_sites_need_no_more_repeats_than_small_ones(spark):
    """A box on 6 of 600 pages, and one that each of two sites has on 3 pages."""
    box = lambda i: "<div>Closed on Monday</div>" if i % 100 == 0 else "<div>Rare</div>" if i % 200 == 1 else ""
    rows = [(i, f"http://a.example/{i}", f"<div><p>{prose(i, 20)}</p></div>{box(i)}") for i in range(600)]
    rows += [(1000 + i, f"http://b.example/{i}", f"<p>{prose(i, 20)}</p><div>Rare</div>") for i in range(3)]
    got = {r.page_id: r.text for r in extract_main_text(frame(spark, rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == prose(i, 20) + (" Rare" if i % 200 == 1 else "") for i in range(600))
    assert all(got[1000 + i] == prose(i, 20) + " Rare" for i in range(3)) and len(got) == len(rows)
