"""The pages here are made up for the tests."""

import re

import pytest

from mastline.llm.webpages import TEXTS, Slot, add_counts, align, blocks, extract_pages, fold, main_text, page_texts, page_wrapper

ARTICLE = """<!doctype html><html><head><title>no</title><style>p{}</style></head><body class="has-sidebar">
<header class="site"><a href="/">Site</a></header><div id="cookieNotice">We use cookies</div>
<main><article class="post"><header><h1>The &amp; title</h1></header><p>One <b>bold</b>&nbsp; word<br>next<p>Two
lines <a href="x">link</a></p><div class="ad-slot"><p>Buy</p></div><ul><li>first<li>second</ul>
<form><label>Mail</label><input></form><script>"<p>no</p>"</script><!-- <p>no</p> --></article>
<section id="comments"><article class="comment"><p>Great!</p></article></section></main>
<aside>More</aside><footer>(c)</footer></body></html>"""


def soup(i, words):
    """A page without any telling element or class name."""
    paragraphs = "".join(f"<div class=t>{w} of page {i}, and a little more.</div>" for w in words)
    extra = "<div class=x>Sale ends soon</div>" if i % 2 == 0 else ""
    return (f"<body><div class=q><div><a href=1>Home</a></div><div><a href=2>News {i}</a></div></div>{extra}"
            f"<div class=r><div class=s>Heading {i}</div>{paragraphs}</div><div class=z>All rights reserved</div>")


def test_article_without_its_surroundings():
    assert main_text(ARTICLE, None).split("\n") == [
        "The & title", "One bold word next", "Two lines link", "first", "second"]


@pytest.mark.parametrize("page", [None, "", " ", "<", "<p", "<!--", "<script>", "&", "</p></div>", "<a href='x>", "\x00", "<svg><p>x</svg>"])
def test_broken_markup_gives_a_string(page):
    assert isinstance(main_text(page, None), str)


def test_cut_page_and_plain_text():
    assert main_text("<article><p>One</p><p>Tw", None) == "One\nTw"
    assert main_text("just text &lt;3", None) == "just text <3"
    assert [b.text for b in blocks("<p>a <i>b</i> <em class=ad>x</em> c</p>") if not b.outside] == ["a b", "c"]


def test_folding_and_alignment():
    step = lambda path, text=1: Slot(path, 1, False, text)
    twice = fold([step("h"), step("p"), step("h", 2), step("p"), step("f")])
    assert [(s.path, s.repeated, s.text) for s in twice] == [("h", True, None), ("p", True, 1), ("f", False, 1)]
    both = align([step("a"), step("b"), step("c")], [step("a", 2), step("c")])
    assert [(s.path, s.pages, s.text) for s in both] == [("a", 2, None), ("b", 1, 1), ("c", 2, 1)]


def test_wrappers_drop_what_a_host_repeats(spark):
    rows = [(i, f"https://WWW.site.example/{i}", soup(i, ["First", "Second", "Third"][:1 + i % 3])) for i in range(40)]
    rows += [(100, None, None), (101, "x", ""), (102, "http://other.example", ARTICLE), (102, "http://other.example", ARTICLE)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.page_id < 40:
            want = [f"Heading {r.page_id}"] + [f"{w} of page {r.page_id}, and a little more." for w in ["First", "Second", "Third"][:1 + r.page_id % 3]]
            assert r.text.split("\n") == want and r.n_chars == len(r.text)
        elif r.page_id == 102:
            assert r.text == main_text(ARTICLE, None)
        else:
            assert (r.text, r.n_chars) == ("", 0)


def extracted(spark, pages):
    rows = [(i, "http://site.example", p) for i, p in enumerate(pages)]
    return [r.text for r in extract_pages(spark.createDataFrame(rows, "i long, url string, html string")).orderBy("i").collect()]


def test_site_texts_with_exceptions_and_in_repeated_groups(spark):
    """One page has another footer, and the footer's lines lie at one path."""
    foot = "<div class=z>All rights reserved</div><div class=z>Made in {}</div>"
    got = extracted(spark, [f"<body><p>Text {i}</p>" + foot.format("Rome" if i == 3 else "Paris") for i in range(30)])
    assert got == [f"Text {i}" + "\nMade in Rome" * (i == 3) for i in range(30)]


def test_counts_tell_how_far_they_fall_short():
    counts, lost = {}, 0
    for i in range(5000):
        counts, lowered = add_counts(counts, {-1: 1, i: 1})
        lost += lowered
    assert len(counts) <= 2 * TEXTS and counts[-1] <= 5000 <= counts[-1] + lost <= 5000 + 2 * 5000 / TEXTS


def test_site_text_on_just_over_half_of_pages_among_many_others(spark):
    """A line stands on 21 of 40 pages, at the path of thousands of other lines."""
    own = [[f"Line {i} of page {page}" for i in range(700)] for page in range(40)]
    line = "<div>{}</div>".format
    got = extracted(spark, ["".join(map(line, [*lines, "Follow us"] if page < 21 else [*lines, "Goodbye"])) for page, lines in enumerate(own)])
    assert got == ["\n".join(lines if page < 21 else [*lines, "Goodbye"]) for page, lines in enumerate(own)]


@pytest.mark.parametrize("layout", ['style="overflow:hidden"', 'class="overflow-hidden"', 'class="with-sidebar"', 'class="sidebar-layout"',
                                    'class="a" data-x="hidden"'])
def test_layout_around_an_article(layout):
    inner = "<article><p>The text</p><div class=share>Share</div></article><div class=sidebar>More</div>"
    for page in (f"<div {layout}>{inner}</div>", f"<main><div {layout}>{inner}</div></main>"):
        assert main_text(page, None) == "The text"


@pytest.mark.parametrize("mark", ["hidden", 'hidden=""', 'style="display: none"', "class=hidden", "class=related"])
def test_hidden_and_other_parts_stay_out(mark):
    assert main_text(f"<div>The text</div><div {mark}><article>Other</article></div>", None) == "The text"


def test_copies_and_article_headings_keep_their_text(spark):
    assert extracted(spark, ["<article><h1>T</h1><p>A</p></article>"] * 6) == ["T\nA"] * 6
    assert extracted(spark, ["<div>T</div><p>A</p>"] * 6) == ["T\nA"] * 6
    got = extracted(spark, [f"<article><h2>Abstract</h2><p>{i}</p></article>" for i in range(8)])
    assert got == [f"Abstract\n{i}" for i in range(8)]


@pytest.mark.parametrize("part", ['<h2 id="related-work">Kept</h2>', '<h2 id="search">Kept</h2>', '<p class="social-history">Kept</p>',
                                  '<p id="comments">Kept</p>', '<section id="comments-on-plato">Kept</section>'])
def test_article_parts_named_after_their_words(part):
    assert main_text(f"<article><p>Text</p>{part}</article>", None) == "Text\nKept"


@pytest.mark.parametrize("name", ["ad-300x250", "site-footer", "cookieNotice", "share-buttons", "related", "sidebar_left"])
def test_whole_names_of_other_parts(name):
    assert main_text(f"<article><p>Text</p><div class='{name}'>Other</div></article>", None) == "Text"


def test_numbered_names_share_a_wrapper():
    wrapper = []
    for i in range(1000):
        wrapper = align(wrapper, page_wrapper(f"<div class='post-{i} t'><p>Text {i}</p></div><div class=z>Foot</div>"))
    assert len(wrapper) == 2 and wrapper[0].pages == 1000


def test_empty_table(spark):
    assert extract_pages(spark.createDataFrame([], "url string, html string")).count() == 0


def test_pages(spark, sf001):
    import html
    pages = spark.read.parquet(sf001 + "/pages.parquet").select("page_id", "html").collect()
    got = {r.page_id: r.text for r in page_texts(spark, sf001).collect()}
    for page_id, markup in pages:
        inner = re.sub(r"</?b>|<br>", "", re.search(r"<article>(.*?)</article>", markup, re.S)[1])
        texts = (" ".join(html.unescape(t).split()) for t in re.split(r"</?\w+>", inner))
        assert got[page_id] == "\n".join(t for t in texts if t)
