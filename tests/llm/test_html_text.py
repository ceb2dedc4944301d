import re

from conftest import data_dir

from parityflow.llm.html_text import MANY_PAGES, extract_text, main_text

PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p><article>';</script></head><body>"
    "<header>Site</header><nav><ul><li><a href=/x>Menu</a></li></ul></nav><!-- <p>no</p> --><div class='ad'>Buy</div>"
    "<article><h1>Head &amp; line</h1><p><b>One\n two<br>th<i>r</i>ee<p>4 &lt; 5 &eacute;&#33;</p><aside>Side</aside>"
    "<div class='post-comments'><p>First!</p></div></article><form>Mail <input value='a>b'></form><footer>&copy; x</footer>"
)


def test_main_text():
    assert main_text(PAGE) == "Head & line One two three 4 < 5 é!"
    assert main_text(PAGE + "</body></html>") == main_text(PAGE)


def test_odd_markup():
    assert [main_text(h) for h in (None, "", " ", "plain  a < b", "<p>open", "</div></p>x", "<script>never closed", "<", "<p", "a<!-- b")] == [
        "", "", "", "plain a < b", "open", "x", "", "<", "<p", "a"
    ]
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_names_do_not_drop_the_article():
    side = "<div class='sidebar'>Side</div>"
    for page in (
        f"<main class='content no-sidebar'><p>Text</p>{side}</main>",
        f"<div class='site has-sidebar'><p>Text</p></div>{side}",
        f"<div class='site sidebar'><div><main><p>Text</p></main></div></div>{side}",
        f"<div id=search><article><p>Text</p>{side}</article></div><p>Date</p>",
        "<article class='post widget'><p>Text</p></article>",
        "<article><p>Text</p></article><div id='comments'><article>First!</article></div>",
        "<div class='sidebar'><article>Teaser</article></div><main><p>Text</p></main>",
    ):
        assert main_text(page) == "Text"


def test_forms_and_hidden_names_keep_the_article():
    story = "<h1>Head</h1><p>The whole story, told at length</p>"
    assert main_text(f"<body><form action=/p id=aspnetForm>{story}<div class=menu>Home</div></form></body>") == "Head The whole story, told at length"
    assert main_text(f"<form><article>{story}<form>Mail <input></form></article></form>") == "Head The whole story, told at length"
    assert main_text("<article data-title='The hidden truth' title=\"display:none\"><p>Text</p></article>") == "Text"
    for attributes in ("hidden", "id=a hidden=''", "style='color:red; display: none'", "HIDDEN class='x'"):
        assert main_text(f"<p>Text</p><div {attributes}><p>Unseen</p></div>") == "Text"


def test_template_of_a_host_is_removed(spark):
    notice = "<div><span>Read our rules</span></div>"
    rows = [(i, f"https://A.example/{i}", f"<body>{notice}<div><p>page {i}</p></div>", "x") for i in range(MANY_PAGES)]
    rows += [(100, "http://b.example", f"{notice}<p>other host</p>", "x"), (101, None, None, None), (102, "?", notice, "x")]
    rows += [(200 + i, "http://c.example", "<article><div><p>A quoted passage</p></div></article>", "x") for i in range(MANY_PAGES)]
    rows += [(300 + i, "http://d.example", notice, "x") for i in range(MANY_PAGES)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    expected = {i: f"page {i}" for i in range(MANY_PAGES)} | {100: "Read our rules other host", 101: "", 102: "Read our rules"}
    expected |= {200 + i: "A quoted passage" for i in range(MANY_PAGES)} | {300 + i: "Read our rules" for i in range(MANY_PAGES)}
    assert found == expected


def test_copies_of_a_page_are_no_template(spark):
    """Made-up pages: a host with copies of an article, and one where a page
    without an article was published again under many dates."""
    article = "<article><h1>Prices</h1><ul><li>Tea 3</li></ul><table><tr><td>Cake 4</td></tr></table></article>"
    rows = [(i, "http://a.example", f"<p>Seen {i} times</p>{article}") for i in range(2 * MANY_PAGES)]
    menu, story = "<div>Home News</div>", "<div><p>The whole story</p></div>"
    rows += [(100 + i, "http://b.example", f"{menu}<p>Day {i}</p>{story}") for i in range(MANY_PAGES)]
    rows += [(200 + i, "http://b.example", f"{menu}<p>Other page {i}</p>") for i in range(2 * MANY_PAGES)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {i: "Prices Tea 3 Cake 4" for i in range(2 * MANY_PAGES)}
    expected |= {100 + i: f"Day {i} The whole story" for i in range(MANY_PAGES)}
    assert found == expected | {200 + i: f"Other page {i}" for i in range(2 * MANY_PAGES)}


def test_articles_of_stored_pages(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extract_text(pages).collect():
        article = re.search(r"<article>(.*?)</article>", html[r.page_id], re.DOTALL)
        if article and "&" not in article[1]:
            assert r.text == " ".join(re.sub(r"</?b>", "", re.sub(r"</?(?:p|h1|br)>", " ", article[1])).split())


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
