"""Articles of web pages, marked and unmarked. All pages are made up."""

from __future__ import annotations

import html
import re
import time

from termweight.llm import jobs
from termweight.llm.main_text import extract_main_text, main_text
from tests.llm.rows import prose


def test_articles_of_the_pages_table(spark, small_tables):
    """The pages there mark their article, so it can be cut out by its tags."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small_tables}/pages.parquet").collect()}
    found = jobs.page_articles(spark, small_tables).collect()
    assert len(found) == len(pages) and found[0].asDict().keys() == {"page_id", "url", "text", "n_chars"}
    for row in found:
        inside = re.search("<article>(.*)</article>", pages[row.page_id], re.S)[1]
        blocks = [html.unescape(re.sub("<[^>]*>", " ", b)) for b in re.split("</?(?:p|h1)>", inside)]
        expected = "\n\n".join(" ".join(b.split()) for b in blocks if b.strip())
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_article_without_marks():
    body = [prose(k, 40) for k in range(6)]
    menu = "".join(f"<div><a href='/{k}'>{prose(k, 3)}</a></div>" for k in range(12))
    page = (f"<body>{menu}<div>Sign in</div><h2>The title</h2><p>{body[0]}</p><p>Short.</p><table><tr><td>{body[1]}"
            f"</table><p>{'</p><p>'.join(body[2:])}</p>{menu}<p>Imprint</p></body>")
    assert main_text(page).split("\n\n") == ["The title", body[0], "Short.", *body[1:]]


def test_what_stands_beside_an_article():
    text = prose(1, 50)
    beside = ["<nav>n</nav>", "<div class='cookie-notice'><p>n</div>", "<form>n<input></form>", "<aside>n<div>n</div></aside>",
              "<section id=comments><article><p>" + prose(2, 90) + "</article></section>", "<span class='ad'>n</span>",
              "<script>if (a < b) t = '</p>n'</script>", "<style>n {}</style>", "<!-- n <p>n -->", "<p role=alert>n"]
    for part in beside:
        page = f"<article>{part}<h1>A &lt; B</h1>{part}<p class='no-sidebar'>{text}<br>x&nbsp;<b>y</b>z {part}</article>{part}"
        assert main_text(page).split("\n\n") == ["A < B", f"{text} x yz"], part


def test_broken_pages_take_no_longer():
    start = time.time()
    for part in ("<a \"", "<a b='", "<", "<!--", "<p", "<script>", "<div>", "</div>", "&", "<li>x", "<b class=ad>"):
        main_text(part * 200_000)
    assert time.time() - start < 60


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "<p>Hello"), (4, "<p>Hello"), (None, "plain é\n text"), (6, "<nav>only</nav>"),
            (7, "<p>" + "word " * 300_000)]
    pages = spark.createDataFrame([(*r, "kept", "gone") for r in rows], "page_id int, html string, size string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "size", "text", "n_chars"]
    assert [(r.page_id, r.n_chars) for r in found.collect()] == [
        (1, 0), (2, 0), (3, 0), (4, 5), (4, 5), (None, 12), (6, 0), (7, 1_499_999)]
    assert extract_main_text(pages.limit(0)).collect() == []
