import os
import re
import time

from lakewright.llm.html_text import extract_text, main_text, page_texts

LONG = "The river is wide at this place and the old bridge was built by the people of the town in a single summer."

# Made-up pages.
MARKED = f"""<!DOCTYPE html><html><head><title>T &amp; T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><a href="/">Home</a></nav>
<div id="cookie-notice"><p>We use cookies. {LONG}</p></div>
<article class="post comments-open"><header><h1>Bridge&nbsp;of  stone</h1></header><p>{LONG}<p>Short<br>line &lt;b&gt;
<div class='ad'>{LONG}</div><p>End.</p><script>if (a<b) document.write("</p>")</script>
<section class="comments"><article class="comment"><p>{LONG}</p></article></section></article>
<aside><p>{LONG}</p></aside><form><p>{LONG}</p><input></form><footer>&copy; me</footer></body></html>"""

PLAIN = f"""<body><div><a href=1>One</a> <a href=2>Two</a></div><h2>A title</h2><div>{LONG}</div><div>Yes.</div><div>{LONG}</div>
<div><a href="x">{LONG}</a></div><div>Imprint</div>"""


def test_marked_article():
    assert main_text(MARKED).split("\n") == ["Bridge of stone", LONG, "Short line <b>", "End."]


def test_page_without_marks():
    assert main_text(PLAIN).split("\n") == ["A title", LONG, "Yes.", LONG]


def test_articles_that_are_only_teasers():
    teaser = '<article><h3><a href="/x">Another story</a></h3><p><a href="/x">Read on</a></p></article>'
    page = f"<body><h1>A title</h1><div>{LONG}</div><div>Yes.</div><div>{LONG}</div>{teaser * 3}</body>"
    assert main_text(page).split("\n") == ["A title", LONG, "Yes.", LONG]


def test_page_in_a_language_without_listed_words():
    russian = "Река в этом месте широкая, и старый мост построили жители города за одно лето, когда вода стояла низко."
    chinese = "这条河在这里很宽，那座古老的石桥是镇上的居民在一个夏天里一起修建的，当时河水很浅。"
    for text in (russian, chinese):
        page = f'<div><a href=1>{text}</a></div><div>{text}</div><div>{text}</div><div class="cookie">{LONG}</div><div>©</div>'
        assert main_text(page).split("\n") == [text, text]


def test_page_inside_a_form_and_broken_markup():
    assert main_text(f"<form><main><p>{LONG}</main></form>") == LONG
    assert main_text(f'<article><p class="x>{LONG}</p><p>{LONG}') in (LONG, f"{LONG}\n{LONG}")
    assert main_text("<article><p>a<b>b</b>c &eacute;&#x4e2d;") == "abc é中"
    for broken in ["", "<", "<p", "<!-- ", "<script>", "</p></div>", "<a <b <c", "plain", '<p x="' * 2000]:
        main_text(broken)


def test_wrappers_whose_names_mention_other_parts():
    for name in ("has-sidebar", "no-comments", "header-fixed", "site with-nav"):
        assert main_text(f'<div class="{name}"><nav>Home</nav><article><p>{LONG}</p></article><div class="comments"><p>{LONG}</p></div></div>') == LONG
        assert main_text(f'<body><div class="{name}"><nav>Home</nav><div>{LONG}</div><div>{LONG}</div><div class="sidebar">{LONG}</div></div>') == f"{LONG}\n{LONG}"
    inside = f'<article><p>{LONG}</p><div class="share-price">Up by 3 %</div><div class="share-buttons">Share</div></article>'
    assert main_text(inside) == f"{LONG}\nUp by 3 %"


def test_pages_of_little_text():
    assert main_text("<html><body><p>Back on Monday, at eight.</p></body></html>") == "Back on Monday, at eight."
    assert main_text('<body><nav><a href="/">Home</a></nav><p><a href="/">Home</a></p><div class="cookie">We use cookies.</div></body>') == ""


def test_broken_pages_take_time_in_proportion():
    for unit in ('<a href="x', "<div>", "</p>", "<!x", "<p '", '<div class="ad">'):
        pages = [(unit * n) + "</p>" * (n if unit == "<div>" else 0) for n in (20_000, 80_000)]
        times = []
        for page in pages:
            start = time.process_time()
            main_text(page)
            times.append(time.process_time() - start)
        assert times[1] < 10 * times[0] + 0.2, unit  # sixteen times as much if it grew with the square


def test_odd_rows(spark):
    rows = [(1, "u", None, "k"), (2, None, "", "k"), (3, "u", MARKED, "k"), (3, "u", MARKED, "k"), (4, "u", f"<article>{f'<p>{LONG}</p>' * 5000}", "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((r.page_id, r.n_chars, len(r.text)) for r in extract_text(pages).collect())
    assert [f[0] for f in found] == [1, 2, 3, 3, 4] and all(a == b for _, a, b in found)
    assert found[0][1] == found[1][1] == 0 and found[4][1] == 5000 * (len(LONG) + 1) - 1
    assert extract_text(pages.limit(0)).collect() == []


def test_articles_of_the_test_tables(spark, data_dir):
    for r in page_texts(spark, os.path.join(data_dir, "sf0.001")).join(
        spark.read.parquet(os.path.join(data_dir, "sf0.001", "pages.parquet")).select("page_id", "html"), "page_id"
    ).collect():
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", r.html or "", re.DOTALL)
        assert r.text.count("\n") <= len(re.findall(r"<p>|<h1>", article[1])) if article else not r.text
        assert "track(" not in r.text and "<p>" not in r.text
