"""All pages are made up for the tests."""

import random

from catalogframes.llm.html_text import Page, main_texts


def text(html, recurring=()):
    return Page(html).main_text(recurring)


def test_article_without_its_surroundings():
    page = """<!doctype html><html><head><title>No</title><script>var a = "</p><article>no";</script></head>
    <body class="with-sidebar"><header><a href=/>Site</a></header><nav>Menu</nav><div id="cookieNotice">Cookies?</div>
    <main><article class="post comments-open"><header><h1>A &amp; B</h1></header>
    <p>One  <b>bo</b>ld<br>line &lt;1&gt; <!-- <p>no --> &copy<p>Two<div class=ad>Buy</div><ul><li>x<li>y</ul>
    <table><tr><td>1<td>2<tr><td>3</table><form>Mail <input> <button>Go</button></form>
    <aside>Also</aside><section class="comments"><article class="comment">First!</article></section></article>
    <div>More to read</div></main><footer>End</footer></body></html>"""
    assert text(page) == "A & B\nOne bold line <1> ©\nTwo\nx\ny\n1 2\n3"


def test_damaged_pages():
    assert text("") == "" and text("  \n ") == "" and text("a < b & c") == "a < b & c"
    assert text("<p>one</b></p></p>two</div><p>three<i>") == "one\ntwo\nthree"
    assert text("<article><p><b>one<br><p>two</article>no") == "one\ntwo"
    assert text("<div>" * 5000 + "deep") == "deep"
    assert text("<nav>only a menu</nav>") == ""
    assert len(text("<p>" + "word " * 300_000)) == 1_499_999


def test_what_a_site_repeats_goes(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]

    def prose(n=60):
        return " ".join(rng.choices(words, k=n))

    rows, expected = [], {}
    shared = prose()  # a paragraph that several articles quote
    for i in range(40):
        title, one, two = prose(4), prose(), shared if i % 2 else prose()
        if i >= 30:  # copies of one article
            title, one, two = "Copied", shared + " x", shared + " y"
        unmarked = (f"<div><div>Our site</div><div><a href=/{i}>Home</a></div></div><div><h1>{title}</h1><p>{one}</p>"
                    f"<div>Tell a friend</div><p>{two}</p></div><p>Imprint</p>")
        host = "a.example" if i % 10 else "rare.example"
        rows.append((i, f"https://u@{host.upper()}:80/{i}", unmarked, "mine", "mine"))
        extra = ("Our site\nHome\n", "\nTell a friend", "\nImprint") if i % 10 == 0 else ("", "", "")
        expected[i] = f"{extra[0]}{title}\n{one}{extra[1]}\n{two}{extra[2]}"
    rows += [(100, None, "<p>no url</p>", "mine", "mine"), (101, "x", None, "mine", "mine"), (102, None, "", None, None), rows[1]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string").repartition(3)
    found = main_texts(pages)
    assert sorted(found.columns) == sorted(pages.columns)
    found = found.collect()
    assert len(found) == len(rows) and {r.host for r in found} == {"mine", None}
    assert {r.page_id: r.text for r in found} == expected | {100: "no url", 101: "", 102: ""}
    assert main_texts(pages.where("page_id < 0")).count() == 0
