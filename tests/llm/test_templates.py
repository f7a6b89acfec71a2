"""Test main text extraction from HTML pages. All sites and their content are synthetic."""

from collections import Counter
from random import Random

import pytest

from panelkeeper.llm.html_blocks import parse_page
from panelkeeper.llm.templates import extract_main_text
from tests.llm.corpus import table, with_conflicting_columns
from tests.market import collect_sorted_rows


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def texts(spark, urls_and_html) -> list[str]:
    pages_df = pages(
        spark, [(page_id, *page) for page_id, page in enumerate(urls_and_html)]
    )
    return [
        text
        for _, text in collect_sorted_rows(extract_main_text(pages_df), "page_id text")
    ]


def make_unstructured_page(story: str) -> str:
    """Build a page with no semantic markup to distinguish the template from the content."""
    return f"<div><p>Welcome!<p>Since 1999</div><div><h1>Title</h1><p>{story}</div><div>Bye</div>"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a \n\t<b>b</b>c &amp;&nbsp;&#x44; &lt;p&gt; </p><p> </p>",
            ["a bc & D <p>"],
        ),
        (
            "<p><b>one<br><p>two</i></div><ul><li>three<li>four",
            ["one", "two", "three", "four"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->text',
            ["text"],
        ),
        (
            "<nav>n</nav><header>h</header><p>body<aside>a</aside><footer>f</footer>",
            ["body"],
        ),
        (
            "<p>teaser<article><header>h</header>body<footer>f</footer></article>",
            ["h", "body"],
        ),
        (
            '<main>a<div class="ad-slot">b</div><form>c</form><p id="userComments">d</main>e',
            ["a"],
        ),
        (
            '<div class="has-sidebar"><p>a<span class="ad">!</span> b<p hidden>c</div>',
            ["a b"],
        ),
        ('<p>story<div class="comments"><article>reply</article></div>', ["story"]),
        (
            '<div><a href="/">Home</a> | <a href="/b">News</a></div><p>a <a>link</a>',
            ["a link"],
        ),
        (
            '<div class="layout sidebar-left"><article>story</article></div>by us',
            ["story"],
        ),
        (
            '<div class="layout sidebar-left"><p>the story<p class="ad">b</div>',
            ["the story"],
        ),
        ('<article class="post comments-open">story</article>', ["story"]),
        (
            '<form id="aspnetForm"><main><article>story<form>f</form></article></main>x',
            ["story"],
        ),
        (
            "<main><p>The whole story.</main><article>Teaser</article>",
            ["The whole story."],
        ),
        (
            '<h2 id="social-security">a</h2><p>b <span class="share-price">42</span>',
            ["a", "b 42"],
        ),
        (f'<div class="cookie-bar">{"long " * 99}</div><article>a</article>', ["a"]),
        (
            '<article><h1>Head</h1>story<div class="promo">Buy one today!</div>',
            ["Head", "story"],
        ),
        (
            '<article><h1>H</h1><div class="sidebar-left">the story</div>',
            ["H", "the story"],
        ),
        (
            f'<p>story<ol id="comment-list"><article>{"reply " * 99}</article></ol>',
            ["story"],
        ),
        ("<![bogus[ x ]]>plain < text", ["plain < text"]),
    ],
)
def test_parse_page_extracts_content_blocks(html, expected):
    assert list(filter(None, parse_page(html)["blocks"])) == expected


def test_subtrees_are_hashed_by_tags_and_text_only():
    def get_subtree_hashes(html: str) -> list[int]:
        return [subtree[0] for subtree in parse_page(html)["subtrees"]]

    assert get_subtree_hashes("<div><p>a  b</p></div>") == get_subtree_hashes(
        '<div id="x7"><p><i>a</i> b</div>'
    )
    assert (
        get_subtree_hashes("<div><p>a</p></div>")[1]
        != get_subtree_hashes("<section><p>a</p></section>")[1]
    )


def test_removes_recurring_subtrees_only_within_same_host(spark, as_if_large):
    url_formats = (
        "https://Site.test/{}",
        "http://www.site.test:80/?p={}",
        "//me@site.test#{}",
    )
    site_pages = [
        (url_formats[n % 3].format(n), make_unstructured_page(f"story {n}"))
        for n in range(12)
    ]
    unrelated_pages = [
        (url, make_unstructured_page("alone"))
        for url in ("https://other.test/", None, None, "junk")
    ]
    full_text = "Welcome!\nSince 1999\nTitle\nalone\nBye"
    expected = [f"story {n}" for n in range(12)] + [full_text] * 4
    assert texts(spark, site_pages + unrelated_pages) == expected
    as_if_large()
    assert texts(spark, site_pages + unrelated_pages) == expected


def test_removes_article_blocks_only_when_present_on_nearly_all_pages(spark):
    bodies = [f"story {n}" + "\nA much quoted line." * (n % 2) for n in range(10)]
    html_pages = [
        f"<article>\n{body}\nFollow us!</article>".replace("\n", "<p>")
        for body in bodies
    ]
    assert texts(spark, [("https://site.test/", page) for page in html_pages]) == bodies


def test_removes_rotating_unmarked_templates_on_large_host(spark, as_if_large):
    def make_story(n: int) -> str:
        lines = [f"story {n}, line {line}" for line in range(3)]
        if n < 40:
            lines.insert(n % 4, "A much quoted line.")
        return "\n".join(lines)

    def make_page(n: int, text: str, tag: str) -> tuple[str, str]:
        body = f"<{tag}>\n{text}</{tag}>".replace("\n", "<p>")
        return (
            "https://site.test/",
            f"<div><p>Menu {n % 8}</div>{body}<div>Bye {n % 7}</div>",
        )

    div_texts = [make_story(n) for n in range(240)] + ["copied"] * 30
    article_texts = [f"A common opening.\nreport {n}" for n in range(30)]
    site_pages = [make_page(n, text, "div") for n, text in enumerate(div_texts)]
    site_pages += [
        make_page(n, text, "article") for n, text in enumerate(article_texts)
    ]
    site_pages.append(("https://other.test/", make_page(0, "alone", "div")[1]))
    expected = [*div_texts, *article_texts, "Menu 0\nalone\nBye 0"]
    assert texts(spark, site_pages) == expected
    as_if_large()
    assert texts(spark, site_pages) == expected


def test_duplicate_page_content_is_not_treated_as_template(spark):
    stories = ["copied"] * 20 + ["second", "third"]
    html_pages = [
        f'<div class="ad">{n}</div>{make_unstructured_page(story)}'
        for n, story in enumerate(stories)
    ]
    assert (
        texts(spark, [("https://site.test/", page) for page in html_pages]) == stories
    )


@pytest.mark.parametrize(("tag", "repeats"), [("article", 1), ("div", 9)])
def test_near_duplicate_pages_keep_shared_article(spark, tag, repeats):
    shared_text = "\n".join(f"Paragraph {n} of the story." * repeats for n in range(3))
    stories = [f"{shared_text}\nEdition {n}" for n in range(5)]
    html_pages = [f"<{tag}>\n{story}</{tag}>".replace("\n", "<p>") for story in stories]
    assert (
        texts(spark, [("https://site.test/", page) for page in html_pages]) == stories
    )


def test_per_host_counts_match_reference(spark):
    rng = Random(1)
    lines = [f"line {n}" for n in range(40)]
    weights = [1 / rank for rank in range(1, 41)]
    pages_per_host = {"a": 2, "b": 9, "c": 19}
    site_pages = [
        (h, tuple(rng.choices(lines, weights, k=6)))
        for h in pages_per_host
        for _ in range(pages_per_host[h])
    ]
    counts = Counter(
        (host, line) for host, page in set(site_pages) for line in set(page)
    )
    expected = [
        "\n".join(
            line
            for line in page
            if counts[host, line] < max(3, 0.2 * pages_per_host[host])
        )
        for host, page in site_pages
    ]
    assert (
        texts(
            spark, [(f"//{h}.test", "<p>" + "<p>".join(page)) for h, page in site_pages]
        )
        == expected
    )


def test_removes_large_nested_template_from_long_page(spark):
    def make_page(story: str) -> str:
        entries = [
            f"<div><div><p>entry {n}<p>link {n}</div></div>" for n in range(3000)
        ]
        return "".join([*entries[:1000], f"<p>{story}", *entries[1000:]])

    stories = ["One story.", "Another story.", "A third story."]
    pages_df = pages(
        spark, [(n, "//site.test", make_page(story)) for n, story in enumerate(stories)]
    )
    result_df = extract_main_text(pages_df, pages_in_same_place=3)
    assert collect_sorted_rows(result_df, "page_id text template_blocks") == [
        (n, story, 6000) for n, story in enumerate(stories)
    ]


def test_handles_edge_case_rows(spark):
    deep_html = "<div>" * 5000 + "deep"
    wide_html = "".join(f"<p>{n}" for n in range(20_000))
    rows = [
        (None, None, "x"),
        (1, "", None),
        (2, None, ""),
        (3, None, deep_html),
        (4, None, wide_html),
    ]
    actual = collect_sorted_rows(
        extract_main_text(pages(spark, [*rows, rows[3]])), "page_id url text"
    )
    wide_text = "\n".join(map(str, range(20_000)))
    assert [text for *_, text in actual] == ["x", "", "", "deep", "deep", wide_text]
    assert extract_main_text(pages(spark, [])).isEmpty()
