"""Main text of made-up web pages."""

import pytest

from tandem.llm.html_text import extract_main_text, page_text

BODY = ["The town council met on Tuesday evening to discuss the new bridge over the river & its cost.", "Work starts in spring, and the road will stay closed until the end of the summer at least."]
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>var a = "<p>no</p>";</script></head><body>
<header><h1>Daily News</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/b">Sports</a></li></ul></nav>
<div class="cookie-banner">We use cookies to make this site better for every one of our readers.</div>
<article><h2>A bridge &lt;at last&gt;</h2><p>{BODY[0].replace('&', '&amp;')}</p><!-- <p>gone</p> --><p>{BODY[1].replace(' ', chr(10) + '  ', 3)}</p></article>
<aside><p>Read more about bridges and rivers in our large archive of old stories.</p></aside>
<div id="comments"><p>I have waited for this bridge for twenty years and I am very happy now.</p></div>
<form><label>Your mail</label><button>Send</button></form><footer><p>All rights reserved by the publisher of this site.</p></footer></body></html>"""
WANTED = "\n".join(["A bridge <at last>", *BODY])


def test_article_without_furniture():
    assert page_text(PAGE) == WANTED
    assert page_text(PAGE.replace("<article>", '<div class="post-content">').replace("</article>", "</div>")) == WANTED


def test_linked_headings_and_list_items_of_an_article():
    items = ["Old Bridge", "River", "Town hall plans"]
    linked = "".join(f'<li><a href="/x">{i}</a></li>' for i in items)
    page = f'<nav><ul>{linked}</ul></nav><article><h1><a href="/a">Short Title</a></h1><p>{BODY[0].replace("&", "&amp;")}</p><ul>{linked}</ul><p>{BODY[1]}</p></article>'
    assert page_text(page) == "\n".join(["Short Title", BODY[0], *items, BODY[1]])
    assert page_text(page.replace(f"<p>{BODY[1]}</p>", "")) == "\n".join(["Short Title", BODY[0], *items])


def test_a_marked_box_does_not_hide_unmarked_paragraphs():
    long = " ".join(BODY)
    paragraphs = "".join(f"<p>{p}</p>" for p in (BODY[1], long, BODY[1], long))
    page = f'<div class="text">A short note of the day.</div><div>{paragraphs}</div>'
    assert page_text(page) == "\n".join(["A short note of the day.", BODY[1], long, BODY[1], long])


def test_only_concealing_attributes_conceal():
    for attributes in ('data-title="A hidden world"', "title='hidden'", 'data-note="display: none"', 'data-hidden="no"', 'aria-hidden="false"'):
        assert page_text(PAGE.replace("<article>", f"<article {attributes}>")) == WANTED
    for attributes in ("hidden", 'id="a" HIDDEN=""', "aria-hidden=true", 'style="color: red; display:none"'):
        assert BODY[0] not in page_text(PAGE.replace("<article>", f"<article {attributes}>"))


def test_odd_pages(spark):
    long = "<article>" + f"<p>{BODY[0]}</p>" * 5_000 + "</article>"
    pages = [None, "", "<", "<p", "<nav><a href='x'>Home</a></nav>", "<script>never closed", PAGE, PAGE, long, "<div " * 20_000, '<a href="' * 20_000]
    table = spark.createDataFrame([(i, None, p, "clash") for i, p in enumerate(pages)], "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    assert len(found) == len(pages) and None not in found.values()
    assert [found[i] for i in (0, 1, 4, 5)] == [""] * 4
    assert found[6] == found[7] == WANTED
    assert found[8].count("\n") == 4_999
    assert extract_main_text(table.limit(0)).count() == 0


WORDS = "The bridge over the river was closed on Monday after engineers found cracks in two of its pillars, and repairs will take until spring. " * 3


@pytest.mark.parametrize(
    "page",
    [
        "<form action='/'><nav><a href=/>Home</a></nav><article><h1>Bridge</h1><p>{}</p></article></form>",
        "<form id=aspnet><h1>Bridge</h1><p>{}</p><input type=hidden></form>",
        "<div class='layout has-sidebar'><article><h1>Bridge</h1><p>{}</p></article></div>",
        "<div class='page no-sidebar'><h1>Bridge</h1><p>{}</p></div>",
        "<div id='search-page'><h1>Bridge</h1><p>{}</p></div>",
        "<div data-id='widget-7'><article><h1>Bridge</h1><p>{}</p></article></div>",
        "<article data-role='share'><h1>Bridge</h1><p>{}</p></article>",
    ],
)
def test_what_wraps_a_whole_page_does_not_hide_its_article(page):
    furniture = "<div class='sidebar'><p>Read our other stories about bridges and roads.</p></div><footer>All rights reserved by us.</footer>"
    assert page_text(page.format(WORDS) + furniture) == f"Bridge\n{WORDS.strip()}"


def test_a_form_beside_no_article_gives_no_text():
    assert page_text("<nav><a href=/>Home</a></nav><form><h2>Log in</h2><label>Name</label><input><button>Go</button></form>") == ""
