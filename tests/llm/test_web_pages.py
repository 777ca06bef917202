"""Archives, URL rules and main texts of small made-up pages."""

import gzip
import hashlib
import re
import time

import pytest

from ragloom.llm import url_rules, web_archive, wrappers
from tests.llm.rows import by_id, store

PAGES = "page_id bigint, url string, html string, host string, payload string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "kept", "kept") for r in rows], PAGES)


def test_archive_round_trip_in_chunks(spark, tmp_path):
    texts = {1: "é" * 300, 2: None, 3: "", 4: "short", 5: "short", 9: "é" * 300, 7: "é" * 300, 8: "x" * 64, 10: "y" * 128, 11: "\r\nWARC/1.1\r\n\r\n" * 20}
    rows = pages(spark, [(k, None if k == 4 else f"http://h/{k}\r\nx", t) for k, t in texts.items()]).repartition(3)
    records = web_archive.with_revisits(rows.selectExpr("page_id AS id", "url AS uri", "cast(html AS binary) AS payload"), "test")
    archives = web_archive.write_archives(web_archive.payload_chunks(records, 64), f"file://{tmp_path}/warc", "test")
    found = {}
    for r in web_archive.read_archives(archives, chunk_bytes=64).orderBy("chunk_no").collect():
        found.setdefault(int(r["record_id"]), []).append(r)
    assert set(found) == set(texts)
    for k, chunks in found.items():
        own = (texts[k] or "").encode()
        revisit = k in (7, 9)
        assert b"".join(c["chunk"] for c in chunks) == (b"" if revisit else own)
        assert all(len(c["chunk"]) <= 64 for c in chunks) and [c["is_last"] for c in chunks] == [False] * (len(chunks) - 1) + [True]
        assert chunks[-1]["digest"] == hashlib.sha256(own).hexdigest() and chunks[-1]["payload_bytes"] == len(own)
        assert (chunks[0]["record_type"], chunks[0]["refers_to"]) == (("revisit", "1") if revisit else ("response", None))
        if not revisit:
            assert chunks[0]["digest"] == hashlib.sha256(own[:64]).hexdigest()


def test_damaged_archive_is_reported(tmp_path):
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:1>\r\nWARC-Payload-Digest: sha256:00\r\nContent-Length: 3\r\n\r\n"
    for name, body, message in [("digest", b"abc\r\n\r\n", "digest"), ("short", b"ab", "ends early")]:
        path = tmp_path / f"{name}.warc.gz"
        path.write_bytes(gzip.compress(head + body))
        with pytest.raises(ValueError, match=message):
            list(web_archive.archive_chunks(f"file://{path}", True))


def test_page_archive_job(spark, tmp_path):
    root = store(spark, tmp_path / "t", pages=pages(spark, [(5, "u", "a" * 100), (2, None, "a" * 100), (2, None, "a" * 100), (3, "u", "a" * 99), (4, "u", "a" * 99)]))
    rows = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in web_archive.page_archive(spark, root).collect())
    assert rows == [(2, 100, "response", None)] * 2 + [(3, 99, "response", None), (4, 99, "response", None), (5, 100, "revisit", 2)]
    assert web_archive.page_archive(spark, store(spark, tmp_path / "e", pages=pages(spark, []))).count() == 0


def plain_verdict(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = host.translate({c: c + 32 for c in range(65, 91)})
    best = None
    for rule, verdict in url_rules.SITE_RULES.items():
        own_host, own_path = rule.split("/", 1)
        if (host == own_host or host.endswith("." + own_host)) and path.startswith("/" + own_path) and (best is None or len(rule) > len(best[0])):
            best = rule, verdict
    parts = re.split("[^A-Za-z0-9]+", (host + path).translate({c: c + 32 for c in range(65, 91)}))
    bad = any(tuple(parts[k:k + len(w.split("-"))]) == tuple(w.split("-")) for w in url_rules.BLOCKED_WORDS for k in range(len(parts)))
    return host, path, best and best[0], best[1] if best else "block" if bad else "allow"


def test_url_verdicts_match_plain_rules(spark, tmp_path):
    urls = [None, "", "no scheme/org/", "http://", "http://org", "http://org/", "http://ORG/x", "http://a.Example.org/es/1", "http://example.org/es",
            "http://example.org/en/123?x=/es/", "http://myexample.org/en/1", "http://x.com/fr/1", "http://x.com/de/1", "http://x.com/De/1",
            "http://x.com/#/de/", "http://casino-win.net/a", "http://casinos.net/a", "http://x.net/payday-loans", "http://x.net/payday/x/loans",
            "a://b://c.org/", "http://x.net/de\n/xxx", "http://spam.org/de/", "http://x.net/Casino/", "http://x.net/a/PAYDAY-Loans",
            "http://x.net/\u212aeygen"]
    root = store(spark, tmp_path / "t", pages=pages(spark, [(i, u, None) for i, u in enumerate(urls)] + [(99, "http://org/", None)]))
    rows = by_id(url_rules.page_url_verdicts(spark, root), "page_id")
    assert len(rows) == len(urls) + 1
    for i, url in enumerate(urls):
        assert tuple(rows[i][c] for c in ("host", "path", "rule", "verdict")) == plain_verdict(url), url
    assert url_rules.page_url_verdicts(spark, store(spark, tmp_path / "e", pages=pages(spark, []))).count() == 0


def test_rules_are_indexed_by_complete_words():
    assert url_rules.site_rule("example.org/en/1", "block")[4] == ["example", "org", "en"]
    assert url_rules.site_rule("org/", "allow")[4] == ["org"]


ARTICLE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<nav><ul><li>Home<li>About</ul></nav><div class="ad">Buy</div><article><header><h1>Fish &amp; chips</h1></header>
<p>One <b>two</b><br>three&nbsp;&#233;<p>Four<script>var x = "</p>"</script> five</p><form>Name <input></form>
<aside>See also</aside><div class="comments"><p>First!</p></div><!-- note --><table><tr><td>a<td>b<tr><td>c</table></article>
<footer>&copy; site</footer>"""


def test_main_text_of_a_page():
    assert wrappers.main_text(ARTICLE, None) == "Fish & chips\n\nOne two three é\n\nFour five\n\na b\n\nc"
    assert wrappers.main_text("<div><p>Only <i>this</i>", None) == "Only this"
    for page in ("", "<article></article>", "<nav>x</nav>", "<", "</p>"):
        assert wrappers.main_text(page, None) in ("", "<")
    assert len(wrappers.main_text("<div>" * 3000 + "<p>" + "deep " * 50_000, None)) == 5 * 50_000 - 1


def test_constant_nodes_of_a_site_are_template(spark):
    page = lambda k: f"<div><div>Welcome to our site</div><div class=body><p>Story {k}<p>More {k * k}</div><p>All rights reserved</div>"
    rows = [(k, f"http://a.net/{k}", page(k)) for k in range(8)] + [(50 + k, "http://copies.net/", page(3)) for k in range(9)]
    rows += [(70, "http://one.net/", page(7)), (71, None, None), (72, "http://a.net/x", "")]
    found = {r["page_id"]: r["text"] for r in wrappers.extracted(pages(spark, rows).repartition(4)).collect()}
    assert len(found) == len(rows) and found[71] == found[72] == ""
    assert all(found[k] == f"Story {k}\n\nMore {k * k}" for k in range(8))
    whole = "Welcome to our site\n\nStory {}\n\nMore {}\n\nAll rights reserved"
    assert found[55] == whole.format(3, 9) and found[70] == whole.format(7, 49)
    assert wrappers.extracted(pages(spark, [])).count() == 0


def test_deeply_nested_pages(spark):
    deep = "<div>" * 4000 + "<p>Story {}" + "</div>" * 3000 + "<p>All rights reserved"
    rows = [(k, "http://deep.net/", deep.format(k)) for k in range(7)]
    found = {r["page_id"]: r["text"] for r in wrappers.extracted(pages(spark, rows)).collect()}
    assert found == {k: f"Story {k}\n\nAll rights reserved" for k in range(7)}


def test_pages_of_many_elements_have_a_template(spark):
    page = "<div class=top>Welcome</div><div class=body>Story {}</div><div class=end>" + "<b>x</b><i>y</i>" * 1100 + "</div>"
    rows = [(k, "http://many.net/", page.format(k)) for k in range(7)]
    found = {r["page_id"]: r["text"] for r in wrappers.extracted(pages(spark, rows).repartition(3)).collect()}
    assert found == {k: f"Story {k}" for k in range(7)}


def test_articles_are_never_template(spark):
    """One article below changing menus, a table that a few articles share, and constant parts of marked articles stay."""
    one = "<nav>Menu {0}</nav><div class=ad>Buy {0}</div><div class=body><p>The only story</div>"
    few = "<div class=top>Welcome</div><div class=body>Story {}</div>"
    marked = "<div class=top>Welcome</div><article><h1>Weather</h1><p>Story {}</article>"
    rows = [(k, "http://one.net/", one.format(k)) for k in range(8)]
    rows += [(100 + k, "http://few.net/", few.format(k) + "<table><tr><td>Units</table>" * (k < 6)) for k in range(20)]
    rows += [(200 + k, "http://marked.net/", marked.format(k)) for k in range(8)] + [(300, "http://marked.net/", few.format(9))]
    found = {r["page_id"]: r["text"] for r in wrappers.extracted(pages(spark, rows).repartition(3)).collect()}
    assert all(found[k] == "The only story" for k in range(8))
    assert all(found[100 + k] == f"Story {k}" + "\n\nUnits" * (k < 6) for k in range(20))
    assert all(found[200 + k] == f"Weather\n\nStory {k}" for k in range(8)) and found[300] == "Story 9"


def test_marked_articles_of_the_template_go(spark):
    """A greeting marked as an article on every page is template; the only article of a page stays even then."""
    page = "<article class=hello>Welcome</article><article><h1>Weather</h1><p>Story {}</article>"
    rows = [(k, "http://a.net/", page.format(k)) for k in range(8)] + [(20, "http://a.net/", "<article class=hello>Welcome</article>")]
    rows += [(30 + k, "http://copies.net/", page.format(1)) for k in range(8)]
    found = {r["page_id"]: r["text"] for r in wrappers.extracted(pages(spark, rows).repartition(3)).collect()}
    assert all(found[k] == f"Weather\n\nStory {k}" for k in range(8)) and found[20] == "Welcome"
    assert all(found[30 + k] == "Welcome\n\nWeather\n\nStory 1" for k in range(8))


def test_places_number_alike_siblings():
    def places(page):
        found = []
        wrappers.read_places([wrappers.parse(page)], found)
        return {place: text for place, text, _ in found}

    one, other = places("<p>a<p>b</p><h1>c</h1><p>d</p>"), places("<h2>new</h2><p>a<p>b</p><ul><li>x</ul><h1>c</h1><p>d</p>")
    assert len(one) == 4 and len(other) == 7
    assert len(one.items() & other.items()) == 3 and one[0] != other[0]


def test_cut_off_pages_are_read_in_time():
    """A page may end anywhere, in the middle of a tag or an attribute too."""
    page = ARTICLE.replace("<p>One", "<p><a href='http://a.net/?q=\"x\"&y=" + "z" * 60 + "' title=\"it's\">One</a>")
    started = time.monotonic()
    for end in range(len(page)):
        assert "Site" not in wrappers.main_text(page[:end], None)
    for tail in ("<a href=" + "x" * 200_000, "<a \"" * 50_000, "<a '\"" * 50_000, "<!" * 100_000, "</script" * 50_000, "<b>" * 100_000 + "</i>" * 100_000,
                 "<select><b>" * 50_000 + "<h1>x" * 50_000, "<li><b>" * 50_000 + "</li>" * 60_000):
        wrappers.parse("<p>Text" + tail)
    assert time.monotonic() - started < 30
    assert wrappers.main_text("<p>Text<a href=\"http://a.net/?q=1", None) == "Text"


def test_marked_articles_and_compound_names():
    page = """<article class="post">Story <math><mi>x</mi><mo>=</mo><mn>1</mn></math><p class="share-price">Up 3%</p><p class="search-history">Old</p>
        <ul class="comment-list"><li>First!</ul><div class="ad-box-2">Buy</div></article><article class="comment">Me too</article><article class="ad">Buy</article>"""
    assert wrappers.main_text(page, None) == "Story x=1\n\nUp 3%\n\nOld"
