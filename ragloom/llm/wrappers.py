"""Main text of web pages by templates induced from the pages of each host.

Every element of a page has a place: the labels on the way to it, each with its number among the like siblings. A place
whose text is the same on all pages that have it belongs to the site's template; a place whose text varies is a slot for
content. The text of a page is what stands in its slots, without elements that are marked as menus, adverts and the like.
Where a page marks article or main elements, only these can be slots, and each is one as a whole.

Places are counted as rows over all pages, so neither the order of pages nor the number of a host's layouts matters.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ragloom.llm.html_tree import Node, blocks_of, parse
from ragloom.llm.tables import saved
from ragloom.llm.url_rules import host_and_path
from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

#: Different articles beside which a place must have the same text before it counts as template.
LEAST_ARTICLES = 5
#: Share of a host's articles on pages without an article or main element that must have the text too.
LEAST_SHARE = 0.5
#: Levels of places; what lies deeper counts as text of the deepest level.
MOST_LEVELS = 60
#: Hosts whose templates a task keeps parsed.
HELD_HOSTS = 1_000
#: Places that a task collects before it passes them on.
PLACES_AT_ONCE = 50_000

CONTENT_TAGS = frozenset(("article", "main"))
OUTSIDE_TAGS = frozenset("nav footer aside form button select input label menu dialog".split())
#: Words of classes, ids and roles that mark what isn't the article.
OUTSIDE_NAMES = frozenset("""ad ads advert advertisement adsense alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus disclaimer footer login menu modal navbar navigation nav newsletter notice pagination popup
    promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that say where or how an element stands, not what it is; a compound name of these and of the words above marks it too.
LAYOUT_NAMES = frozenset("""area bar block bottom box btn button buttons col column container content div footer form global group head header
    inner item items js left link links list main nav outer page panel primary right row secondary section site text thread top
    wrap wrapper""".split())

PLACES = "host string, place bigint, text bigint, article bigint, marked boolean, whole boolean"
#: The place of a page's root, which every page has.
ROOT = 0
#: Seed of the places of marked articles, which are counted apart from the places around them.
ARTICLES = 1


def digest(text: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text, seed) >> 1


NO_TEXT = digest(b"")


def label(node: Node) -> str:
    return " ".join((node.tag, *node.names))


def runs(nodes: list) -> list[list[Node]]:
    """The element children grouped into runs of neighbours with the same label, such as paragraphs or menu items."""
    found: list[list[Node]] = []
    for node in nodes:
        if isinstance(node, Node):
            if found and label(found[-1][0]) == label(node):
                found[-1].append(node)
            else:
                found.append([node])
    return found


def read_places(run: list[Node], found: list[tuple[int, int, list[Node]]], place: int = ROOT, level: int = 0) -> bytes:
    """The text of a run of alike elements; adds the place, the text's digest and the elements of it and all runs below.

    Marked articles and what is left out of every text anyway have no places and add nothing to the text around them.
    """
    if level == MOST_LEVELS:
        text = " ".join(blocks_of(run, beside_slots)).encode("utf-8", "surrogatepass")
    else:
        below = [child for node in run for child in node.children if isinstance(child, str) or not beside_slots(child)]
        texts, met = [], {}
        for own in runs(below):
            name = label(own[0])
            met[name] = met.get(name, 0) + 1
            texts.append(read_places(own, found, digest(f"{name} {met[name]}".encode(), place), level + 1))
        texts += [child.encode("utf-8", "surrogatepass") for child in below if isinstance(child, str)]
        text = b" ".join(b" ".join(texts).split())
    found.append((place, digest(text), run))
    return text


@functools.lru_cache(maxsize=HELD_HOSTS)
def _loaded(template: str) -> frozenset[str]:
    return frozenset(template.split(","))


def template_nodes(root: Node, template: str) -> set[int]:
    """The identities of a page's elements that stand in a place of the template and have its text."""
    found: list[tuple[int, int, list[Node]]] = []
    read_places([root], found)
    known = _loaded(template)
    return {id(node) for place, text, run in found if f"{place}:{text}" in known for node in run}


def marked_articles(root: Node) -> list[Node]:
    """The outermost article and main elements of a page."""
    marked, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        if isinstance(node, Node) and not outside(node):
            if node.tag in CONTENT_TAGS:
                marked.append(node)
            else:
                open_nodes += reversed(node.children)
    return marked


def article_places(marked: list[Node]) -> list[tuple[int, int, list[str]]]:
    """The place of each marked article, its text's digest and its blocks. Like labels are numbered in page order."""
    found, met = [], {}
    for node in marked:
        name, blocks = label(node), blocks_of([node], outside)
        met[name] = met.get(name, 0) + 1
        found.append((digest(f"{name} {met[name]}".encode(), ARTICLES), digest(_joined(blocks)), blocks))
    return found


def _joined(blocks: list[str]) -> bytes:
    return " ".join(" ".join(blocks).split()).encode("utf-8", "surrogatepass")


def main_text(page: str, template: str | None) -> str:
    """The main text of a page: its article or main elements, or the slots of the whole page where it marks none.

    Marked elements that the template has too, such as a greeting on every page, go unless the page has no others.
    """
    root = parse(page)
    if marked := marked_articles(root):
        articles, known = article_places(marked), _loaded(template) if template else ()
        slots = [blocks for place, text, blocks in articles if f"{place}:{text}" not in known]
        if not any(slots):
            slots = [blocks for _, _, blocks in articles]
        return "\n\n".join(block for blocks in slots for block in blocks)
    constant = template_nodes(root, template) if template else ()
    return "\n\n".join(blocks_of([root], lambda node: id(node) in constant or beside_slots(node)))


def beside_slots(node: Node) -> bool:
    return node.tag == "header" or node.tag in CONTENT_TAGS or outside(node)


@functools.lru_cache(maxsize=10_000)
def marks_outside(name: str) -> bool:
    """Whether a class, id or role names what isn't the article: ``ad``, ``comment-list``, but not ``share-price``."""
    words = set(re.split("[-_]+", name))
    return not words.isdisjoint(OUTSIDE_NAMES) and words <= OUTSIDE_NAMES | LAYOUT_NAMES


def outside(node: Node) -> bool:
    return node.tag in OUTSIDE_TAGS or node.tag not in ("html", "body") and any(map(marks_outside, node.names))


def page_places(pages: DataFrame) -> DataFrame:
    """Every place of every page with digests of its text and of the page's article, from ``host, html``.

    The article is the page's main text before any template is known, so fetches of one article with other menus or
    adverts count once.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                root, found = parse(page.as_py() or ""), []
                text, articles = read_places([root], found), article_places(marked_articles(root))
                if articles:
                    text = _joined([block for _, _, blocks in articles for block in blocks])
                article = digest(text)
                rows += [(host, place, text, article, bool(articles), False) for place, text, _ in found]
                rows += [(host, place, text, article, True, True) for place, text, _ in articles]
                if len(rows) >= PLACES_AT_ONCE:
                    yield _packed(rows)
                    rows = []
        if rows:
            yield _packed(rows)

    return pages.select("host", "html").mapInArrow(read, PLACES)


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"host": pa.string(), "place": pa.int64(), "text": pa.int64(), "article": pa.int64(), "marked": pa.bool_(), "whole": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())], names=list(kinds))


def induced_templates(pages: DataFrame, job: str) -> DataFrame:
    """The places of each host's template with their texts, ``host, template``; hosts without any are left out.

    Articles are first made distinct for each place, then counted by place, where counts of a host with a third of all
    pages combine before they are shuffled.
    """
    by_article = (page_places(pages).groupBy("host", "place", "article", "whole")
                  .agg(F.min("text").alias("text"), F.max("text").alias("other"), F.min("marked").alias("marked")))
    places = by_article.groupBy("host", "place", "whole").agg(
        F.min("text").alias("text"), F.max("other").alias("other"), F.count("*").alias("articles"), F.count_if(~F.col("marked")).alias("unmarked"))
    # Marked articles are compared with the other marked pages, all other places with the unmarked ones.
    beside = F.when(F.col("whole") | (F.col("place") == ROOT), F.col("articles")).otherwise(F.col("unmarked"))
    common = saved(places.filter((F.col("articles") >= LEAST_ARTICLES) & (beside > 0)), f"{job}-places")
    hosts = common.filter(F.col("place") == ROOT).select(
        "host", F.col("unmarked").alias("in_unmarked"), (F.col("articles") - F.col("unmarked")).alias("in_marked"))
    in_all = F.when(F.col("whole"), F.col("in_marked")).otherwise(F.col("in_unmarked"))
    constant = (common.filter((F.col("place") != ROOT) & (F.col("text") == F.col("other")) & (F.col("text") != NO_TEXT))
                .join(hosts, "host").filter(beside >= LEAST_SHARE * in_all))
    listed = F.array_join(F.sort_array(F.collect_list(F.concat_ws(":", "place", "text"))), ",")
    return saved(constant.groupBy("host").agg(listed.alias("template")), job)


def extracted(pages: DataFrame, job: str = "templates") -> DataFrame:
    """The main text of each page: ``page_id, url, text`` from ``page_id, url, html``.

    Blocks are separated by an empty line. A null or empty page, and one without an article's text, gives an empty text.
    Copies of an article are one article for the template, so repeated pages never turn their own text into template.
    """
    ship_package(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    templates = induced_templates(pages, job)

    def texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", t.as_py()) for p, t in zip(pages, templates)], pa.string())

    return pages.join(templates, "host", "left").select("page_id", "url", F.arrow_udf(texts, "string")("html", "template").alias("text"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all ``pages`` with its length in code points."""
    return extracted(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
