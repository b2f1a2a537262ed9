import random
import re
from collections import Counter
from html import unescape

import pytest

from censario.llm import frames
from censario.llm.extraction import extract_articles
from censario.llm.markup import Page
from censario.llm.queries import page_articles
from tests.llm.corpora import pages, prose, sample
from tests.support import assert_rows

MENU_HTML = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6))
ARTICLE_TEXT = (
    "The first paragraph of a made-up story, long enough to outweigh its surroundings."
)


def line(seed, n_words):
    return " ".join(prose(seed, n_words).split())


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;\n\tb&#233;<b>c</b> &lt;i&gt;<p>1 < 2<br>d<!-- <p>no -->e",
            "a & béc <i>\n1 < 2\nde",
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script><STYLE>p{}</STYLE><p title='a>b'>yes",
            "yes",
        ),
        (
            "<nav><p>menu</nav><div class='cookie-notice'>Accept</div><footer>small print</footer>",
            "",
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e<aside>no</aside>",
            "T\na\nb\nc\nd\ne",
        ),
        (
            f"<article><header><h1>T</h1></header><div><div class=content><p>{ARTICLE_TEXT}</article>",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<form><div class='sidebar-wrap'><main><p>{ARTICLE_TEXT}</main><div id=sidebar>no</div></div></form>",
            ARTICLE_TEXT,
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<span class=ad>no</span><form><p>no</form><div hidden>no</div></article>",
            ARTICLE_TEXT,
        ),
        (f"<ul>{MENU_HTML}</ul><h1>T</h1><p>{ARTICLE_TEXT}", f"T\n{ARTICLE_TEXT}"),
        (
            f"<div><h1>T</h1><div><p>{ARTICLE_TEXT}</div></div><div id=comments><article>{ARTICLE_TEXT * 5}",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class=x><section><p>{ARTICLE_TEXT}</section><section><p>{ARTICLE_TEXT}</section></div>",
            f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
        ),
        *(
            (f"<{start}><h{level}>T</h{level}><p>{ARTICLE_TEXT}", f"T\n{ARTICLE_TEXT}")
            for start in (
                "article class='post comments-open'",
                "article id=social-policy",
                "main class=sidebar-right",
            )
            for level in (1, 2)
        ),
        (
            f"<div class='content-sidebar-wrap'><article><h2>T</h2><p>{ARTICLE_TEXT}</article></div><p>(c) Us",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<div class='sidebar-right'><article><h2>T</h2><p>{ARTICLE_TEXT}</article><div class=sidebar>no",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<form><ul>{MENU_HTML}</ul><div id='body'><p>{ARTICLE_TEXT}</div><div class='footer'>no</div></form>",
            ARTICLE_TEXT,
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<section id='discussion'><p>a</section><section id='binary-search'>b",
            f"{ARTICLE_TEXT}\na\nb",
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<div id='cookies'><h2>On cookies</h2>a</div>",
            f"{ARTICLE_TEXT}\nOn cookies\na",
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<section id='comments'><h2>Comments</h2><p>{ARTICLE_TEXT * 30}</section>",
            ARTICLE_TEXT,
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<section id='related'><h2>Related</h2><ul>{MENU_HTML}</ul></section>",
            ARTICLE_TEXT,
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<div class='acme-comments'>{ARTICLE_TEXT * 5}</div><article class='comment-card'>no",
            ARTICLE_TEXT,
        ),
        (
            f"<article><p>{ARTICLE_TEXT}</article><section id='discussion'>{ARTICLE_TEXT * 9}</section><form>{ARTICLE_TEXT * 20}",
            ARTICLE_TEXT,
        ),
        (
            "<article><pre>x <span class='hljs-comment'># y</span></pre><code><i class='comment'>z",
            "x # y\nz",
        ),
        (
            f"<article><h2><span id='Social_history'>Social history</span></h2>{ARTICLE_TEXT}",
            f"Social history\n{ARTICLE_TEXT}",
        ),
        (
            f"<header><h1>Site</h1></header><article><header><h2>T</h2></header><p>{ARTICLE_TEXT}",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<ul class='cookie-dough'><li>a</ul><div class='social-icons'>{MENU_HTML}",
            f"{ARTICLE_TEXT}\na",
        ),
        (
            f"<div><h2 class='section-header'>T</h2>{ARTICLE_TEXT}<table><tr class=header><th>a</table>",
            f"T\n{ARTICLE_TEXT}\na",
        ),
        (
            f"<div id=content><div class='page-header'><h1>T</h1></div><p>{ARTICLE_TEXT}",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<article class='sponsored post'><h2>T</h2><p>{ARTICLE_TEXT}</article><p>(c) Us",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<div><h1>T</h1>{ARTICLE_TEXT}</div><div class='sidebar-wrap'>{ARTICLE_TEXT * 3}</div>",
            f"T\n{ARTICLE_TEXT}",
        ),
        (
            f"<article><h1>T</h1><form><p>{ARTICLE_TEXT}</form><div class='ad-wrapper'>no</div></article>",
            "T",
        ),
        (
            "<article><p>a <em class='search'>b</em><p id='market-share'>c<p id='cookie-notice'>no",
            "a b\nc",
        ),
        (
            f"<div class='ad'>{ARTICLE_TEXT}</div><article></article><div class='ad-wrapper'>{ARTICLE_TEXT}</div>",
            "",
        ),
    ],
)
def test_extracts_article_from_single_page(html, text):
    page = Page(html)
    assert page.text_under(page.best_container().path) == text


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_host_vote_overrides_page_choice_and_keeps_full_text(
    spark, many_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)

    def make_page(n):
        article = f"<h1>Title {n}</h1><p>{line(n, 60)}<h2 class='zq'>Ingredients</h2><p>The end."
        return f"<div class='ka item-{n}'>{article}</div><div class='kb'><p>{line(-n, 900 if n == 1 else 9)}</div>"

    rows = [(n, f"http://Example.org/{n}", make_page(n)) for n in range(1, 13)] + [
        (99, "http://other.example/", make_page(1))
    ]
    articles = {
        row.page_id: row for row in extract_articles(pages(spark, rows)).collect()
    }
    for n in range(1, 13):
        assert articles[n][2:] == (
            f"Title {n}\n{line(n, 60)}\nIngredients\nThe end.",
            "div.item.ka",
            "host",
        )
    assert articles[99][2:] == (line(-1, 900), "div.kb", "page")


def test_falls_back_to_page_choice_when_host_container_is_empty(spark):
    bodies = [f"<div class='story'><p>{line(n, 20)}</div>" for n in range(6)]
    bodies.append(f"<div class='story'></div><article><p>{ARTICLE_TEXT}</article>")
    articles = extract_articles(
        pages(
            spark, [(n, "http://example.org/", body) for n, body in enumerate(bodies)]
        )
    )
    assert articles.filter("page_id = 6").first()[2:] == (
        ARTICLE_TEXT,
        "article",
        "page",
    )


def test_host_vote_matches_reference_with_multiple_layouts(spark, many_tasks):
    rng, page_specs = random.Random(6), []
    for n in range(300):
        names = rng.sample("abcdef", k=3, counts=[9, 5, 3, 1, 1, 1])
        lengths = rng.sample(range(0, 40, 4), k=3)
        containers = {
            name: " ".join([f"w{n:03}"] * length)
            for name, length in zip(names, lengths, strict=True)
        }
        page_specs.append(
            (rng.choice(["big"] * 30 + ["small", "tiny", f"own{n}"]), containers)
        )
    page_choices = [
        max(containers, key=lambda name: len(containers[name]))
        for _, containers in page_specs
    ]
    votes = Counter(
        (host, best)
        for (host, containers), best in zip(page_specs, page_choices, strict=True)
        if containers[best]
    )
    host_totals = Counter(host for host, _ in votes.elements())
    rows = [
        (
            n,
            f"http://{host}.example/",
            "".join(
                f"<div class={name}>{text}</div>" for name, text in containers.items()
            ),
        )
        for n, (host, containers) in enumerate(page_specs)
    ]
    # Add link text outside the containers so the whole page does not outscore its best container.
    rows = [(n, url, f"{html}<a href=/>{'link ' * 99}</a>") for n, url, html in rows]
    for row in extract_articles(pages(spark, rows)).collect():
        host, containers = page_specs[row.page_id]
        candidates = {
            name: votes[host, name] for name in containers if containers[name]
        }
        candidates = {
            name: count
            for name, count in candidates.items()
            if count >= 2 and 5 * count >= host_totals[host]
        }
        allowed = [
            name for name in candidates if candidates[name] == max(candidates.values())
        ] or [page_choices[row.page_id]]
        assert row.text in map(containers.get, allowed) and row.chosen_by == (
            "host" if candidates else "page"
        )


def test_duplicate_pages_keep_full_text(spark):
    html = f"<article><h1>T</h1><p class='lead'>Lead.</p><p>{ARTICLE_TEXT}</article>"
    articles = extract_articles(
        pages(spark, [(1, "http://example.org/", html)] * 9)
    ).collect()
    assert [row.text for row in articles] == [f"T\nLead.\n{ARTICLE_TEXT}"] * 9


def test_tied_layouts_each_use_their_own_container_path(spark):
    rows = [
        (n, "http://example.org/", f"<div class='{'ab'[n % 2]}'><p>{line(n, 20)}</div>")
        for n in range(4)
    ]
    articles = extract_articles(pages(spark, rows)).select(
        "page_id", "text", "chosen_by"
    )
    assert_rows(articles, [(n, line(n, 20), "host") for n in range(4)])


def test_handles_null_empty_long_and_deeply_nested_pages(spark):
    url = "http://example.org/"
    cases = [
        (1, url, None, ""),
        (2, url, "", ""),
        (None, None, "bare text", "bare text"),
        (3, "no host", "<article>" + "<p>word" * 30_000, "\n".join(["word"] * 30_000)),
        (4, url, "<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        (5, url, "<p>cut <a href='" + "<" * 50_000, "cut"),
    ]
    articles = extract_articles(pages(spark, [case[:3] for case in cases])).select(
        "page_id", "url", "text"
    )
    assert_rows(articles, [(page_id, url, text) for page_id, url, _, text in cases])
    assert extract_articles(pages(spark, [])).collect() == []


def test_extracts_full_text_of_sample_articles(spark, data_dir):
    expected = []
    for page_id, html in sample(data_dir, "pages", "page_id", "html"):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, text, len(text)))
    assert_rows(
        page_articles(spark, data_dir).select("page_id", "text", "n_chars"), expected
    )
