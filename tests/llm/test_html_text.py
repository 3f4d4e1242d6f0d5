from __future__ import annotations

from velotrack.llm.html_text import extract_text, main_text

LONG = "This sentence of the article is long enough to matter, and it goes on for a while. " * 3


def page(article, around=""):
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header>"
            f"<nav><ul><li><a href='/'>Home</a><li><a href='/x'>News</a></ul></nav>{article}{around}"
            "<footer>&copy; Owner</footer></body></html>")


def test_article_without_furniture():
    article = (f"<article class='post'><header><h1>A &amp; B</h1></header><p>One\n  two&nbsp;<b>th</b>ree<br>four"
               f"<p>{LONG}<script>var t='</p>';</script><!-- <p>no --><ul><li>x<li>y</ul>"
               "<form><input><button>Send</button></form><div class='comments'><p>Reader</p></div></article>")
    expected = "\n".join(["A & B", "One two three four", LONG.strip(), "x", "y"])
    assert main_text(page(article)) == expected
    assert main_text(page(article, "<aside>Side</aside><div id='cookie-notice'>We use</div>")) == expected


def test_page_without_article_element():
    links = "<div>" + "<a href='#'>some other story to read</a> " * 20 + "</div>"
    body = f"<div><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p><p>Short.</p></div></div>"
    assert main_text(page(links + body, links)) == "\n".join(["Title", LONG.strip(), LONG.strip(), "Short."])


def test_wrapped_page_without_article_element():
    links = "<div>" + "<a href='#'>some other story to read</a> " * 20 + "</div>"
    section = f"<div><h2>Part</h2><p>{LONG}</p><p>{LONG}</p><p>Short.</p></div>"
    part = ["Part", LONG.strip(), LONG.strip(), "Short."]
    for start, end in (("<div>", "</div>"), ("<div><div>", "</div></div>")):
        assert main_text(page(f"{start}{links}{section}{links}{end}")) == "\n".join(part)
        whole = f"{start}{links}<div><h1>Title</h1><div>{section * 3}</div></div>{links}{end}"
        assert main_text(page(whole)) == "\n".join(["Title", *part * 3])


def test_values_of_attributes_are_not_names():
    text = f"<p>{LONG}<a href='/hidden-gems' title='a class=ad b'>Gems</a></p>"
    for style in ("style='overflow:hidden'", "data-class='ad'", "data-role=banner"):
        assert main_text(f"<body {style}><div {style}>{text}<p>End</p></div></body>") == f"{LONG}Gems\nEnd"


def test_furniture_has_whole_names_and_never_holds_the_article():
    text = f"<h1>Title</h1><p>{LONG}</p><div class='Share'>Share this</div><p>End</p>"
    comments = f"<div class='post comments'>{f'<p>{LONG}</p>' * 9}</div>"
    for wrapper in ("div class='overflow-hidden'", "div class='has-sidebar'", "div class='elementor-widget'",
                    "div class='widget Blog'", "div hidden", "form id='page'", "div class='modal'"):
        found = main_text(page(f"<{wrapper}><div class='overlay'>{text}</div></{wrapper.split()[0]}>", comments))
        assert found == f"Title\n{LONG.strip()}\nEnd"


def test_broken_and_empty_pages():
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain < text & more") == "plain < text & more"
    assert main_text("<article><p>a<p title='>'>b</div></p>c") == "a\nb\nc"
    assert main_text("<article><p>a</p><script>never closed <p>x") == "a"
    assert main_text("<p>" + "<div>" * 5000 + "deep") == "deep"
    assert main_text("<article>" + "<p>w</p>" * 20000).count("\n") == 19999


def test_rows(spark):
    pages = spark.createDataFrame([(1, "u", page("<article><p>é x</article>")), (None, None, None)],
                                  "page_id long, url string, html string").selectExpr("*", "1 as text")
    found = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert found == [(1, "u", "é x", 3), (None, None, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0
