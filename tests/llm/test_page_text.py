"""The pages below are made up for the tests."""

from quarry.llm.page_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">Home</a></li></ul></nav><!-- x <p>no</p> --><div class="ad">Buy</div>
<article><h1>Head &amp; more</h1><p><b>One<br>two &lt;3&nbsp; x<p>Three <a href="a>b">four</a></p><aside>Side</aside>
<form><input value="q">Ask</form><ul><li>a<li>b</ul><section id="comments"><p>Nice!</p></section>tail</article>
<footer>&copy; us</footer>"""


def test_article_blocks():
    assert main_text(PAGE) == "Head & more\n\nOne two <3 x\n\nThree four\n\na\n\nb\n\ntail"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<article></article>") == main_text("<!-- open <p>x") == ""
    assert main_text("plain  text") == "plain text"
    assert main_text("<div>" * 5000 + "deep" + "</b>" * 10) == "deep"
    assert main_text("<p title='open>x</p><p>y") in ("x\n\ny", "y")


def test_names_hide_no_main_text():
    assert main_text('<article class="post category-social"><p>A</p></article>') == "A"
    assert main_text('<div class="content has-sidebar"><article><p>A</p></article></div>') == "A"
    assert main_text('<article class="share"><h1>T</h1><div class="search"><p>Long text</p></div></article>') == "T\n\nLong text"
    assert main_text('<form id="page"><div class="sidebar"><p>Long text</p></div><div class="menu">Home</div></form>') == "Long text"
    assert main_text('<h1>T</h1><div class="comments"><article><p>Only text</p></article></div>') == "Only text"


def test_named_furniture_still_goes():
    for names in ("ad", "x cookie-banner", "share_buttons", "comment-list", "site-header"):
        assert main_text(f'<div><p>The text</p><div class="{names}"><p>Other</p></div></div>') == "The text", names
    assert main_text('<article><p>Short</p><div id="comments"><article><p>A much longer comment</p></article></div></article>') == "Short"


def test_compound_names_go_however_long_their_text_is():
    for names in ("user-comments", "reader-comments", "comment-body", "userComments", "comment-12", "site-footer", "main-menu",
                  "gdpr-notice", "cookie-message", "google-ad", "ad-top", "left-sidebar"):
        other = f'<div class="{names}"><p>Other words, longer than the text</p></div>'
        assert main_text(f"<article><p>The text</p>{other}</article>") == "The text", names
        assert main_text(f"<article><h1>Title</h1></article>{other}") == "Title", names
        assert main_text(f"<article></article>{other}") == "", names
    for names in ("page-with-sidebar", "no-comments", "tag-ads", "elementor-widget-text"):
        assert main_text(f'<article><p>One</p><div class="{names}"><p>Two</p></div></article>') == "One\n\nTwo", names


def test_the_main_text_lies_where_the_prose_is():
    story = "<h1>Head</h1><p>The story of this page</p>"
    assert main_text(f'{story}<article class="teaser"><p>Next</p></article>') == "Head\n\nThe story of this page"
    assert main_text(f"{story}<article><p>Next</p></article>") == "Head\n\nThe story of this page\n\nNext"
    assert main_text(f"<div>Day</div><div><article>{story}</article></div><article><p>Next</p></article>") == (
        "Head\n\nThe story of this page\n\nNext")
    assert main_text("<article><p>A</p><article class='comment'><p>A longer comment</p></article></article>") == "A"
    assert main_text("<header><h1>Site</h1></header><article><header><h1>Head</h1><i>By X</i></header><p>A</p></article>") == "Head\n\nA"


def test_only_the_site_template_cleans_these_articles(spark):
    box = "<div><h3>Weekly</h3><div>Read <a href='/w'>our letter</a></div></div><table><tr><td>Call 12</table>"
    rows = [(i, f"https://a.example/{i}", f"<article><h1>Title {i}</h1><p>{f'Own text {i}. ' * 20}</p>{box}<div><p>End {i}</p></div></article>")
            for i in range(20)]
    rows.append((20, "https://a.example/short", f"<article><p>Hi</p>{box}</article>"))
    rows.append((21, "https://b.example/alone", f"<article><p>Hi</p>{box}</article>"))
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(texts[i] == f"Title {i}\n\n" + " ".join([f"Own text {i}."] * 20) + f"\n\nEnd {i}" for i in range(20))
    assert texts[20] == "Hi" and texts[21] == "Hi\n\nWeekly\n\nRead our letter\n\nCall 12"


def test_recurring_subtrees_go_but_copied_articles_stay(spark):
    rows = [(i, f"https://a.example/{i}", f"<body><div><i>Welcome to A</i> <div>Login</div></div><div><p>Text {i}</p><p>Same words</p></div>")
            for i in range(20)]
    rows += [(100 + i, "https://b.example/", "<body><div><p>Copy</p></div>") for i in range(20)]
    rows += [(200, None, "<div>Login</div>"), (201, "https://a.example", None), (201, "https://a.example", None), (202, "x", "")]
    df = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in extract_text(df).collect()]
    assert len(got) == len(rows)
    texts = {i: t for i, t, _ in got}
    assert all(texts[i] == f"Text {i}\n\nSame words" for i in range(20))
    assert all(texts[100 + i] == "Copy" for i in range(20))
    assert texts[200] == "Login" and texts[201] == texts[202] == ""
    assert all(n == len(t) for _, t, n in got)
    assert extract_text(df.limit(0)).count() == 0


def test_near_copies_keep_their_text(spark):
    first, second = "<p>The first part of the copied text.</p>", "<p>The second part of the same text.</p>"
    table = "<table><tr><td>A table in the text</table>"
    made = {
        "whole": lambda i: f"<div><a href='/'>Menu {i}</a></div><h1>Title {i}</h1><div>{first}{second}</div>",
        "parts": lambda i: f"<h1>Title {i}</h1><p>Day {i}</p><div>{first}</div><div>{second}</div>",
        "article": lambda i: f"<article><p>Changed paragraph {i}</p><div>{first}</div>{table}<ul><li>{second}</ul></article>",
        "notice": lambda i: f"<div><p>{'A long notice of the site. ' * 3}</p></div><div>Login</div><h1>Title {i}</h1><p>{f'Own text {i}. ' * 9}</p>",
    }
    rows = [(i, f"https://{host}.example/{i}", page(i)) for host, page in made.items() for i in range(20)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in extract_text(df).collect():
        if "notice" in r.url:
            assert r.text == f"Title {r.page_id}\n\n" + " ".join([f"Own text {r.page_id}."] * 9)
        else:
            assert "The first part" in r.text and "The second part" in r.text, r
            assert ("A table" in r.text) == ("article" in r.url)
