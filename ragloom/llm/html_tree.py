"""A small tolerant HTML reader: tags, text and nesting, without attributes other than class, id and role."""

from __future__ import annotations

import html
import re
from collections import Counter

#: A tag that the page ends in reaches to its end. Nothing is tried twice, so reading takes time in proportion to a page's length.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, and not text of the page either.
RAW = frozenset("script style template noscript iframe textarea title svg".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody tfoot thead tr ul""".split())
#: An element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
BARRIERS = frozenset("table ul ol dl select article section div body html main aside nav footer header form".split())


class Node:
    """An element with its tag, the names in its class, id and role without digits, and its children: nodes and pieces of text."""

    __slots__ = ("tag", "names", "children")

    def __init__(self, tag: str, names: tuple[str, ...] = ()):
        self.tag, self.names, self.children = tag, names, []


def parse(page: str) -> Node:
    """The tree of a page. Unclosed elements end with their parent, and end tags without a start are skipped."""
    root = Node("html")
    stack, at = [root], 0
    # Open elements by tag: of the whole page, and of each stretch between barriers.
    opened, scopes = Counter(), [Counter()]

    def close(depth: int) -> None:
        """End all open elements from ``depth`` on."""
        for node in reversed(stack[depth:]):
            opened[node.tag] -= 1
            if node.tag in BARRIERS:
                scopes.pop()
            scopes[-1][node.tag] -= 1
        del stack[depth:]

    while found := MARKUP.search(page, at):
        if found.start() > at:
            stack[-1].children.append(html.unescape(page[at:found.start()]))
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if opened[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*+(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in ("html", "body"):  # the root stands for both
            continue
        ends = ENDS.get(tag) or ({"p"} if tag in BLOCKS else ())
        if any(scopes[-1][t] for t in ends):
            close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag in ends))
        names = [a or b or c for a, b, c in NAMES.findall(found[3])] if found[3] else ()
        node = Node(tag, tuple(re.findall(r"[a-z]+(?:[-_]+[a-z]+)*", " ".join(names).lower())) if names else ())
        stack[-1].children.append(node)
        if tag not in VOID:
            stack.append(node)
            opened[tag] += 1
            scopes[-1][tag] += 1
            if tag in BARRIERS:
                scopes.append(Counter())
    if at < len(page):
        stack[-1].children.append(html.unescape(page[at:]))
    return root


def blocks_of(nodes: list, skipped) -> list[str]:
    """The text blocks below ``nodes`` in page order, white space collapsed, without elements that ``skipped`` names."""
    blocks, pieces = [], []

    def close() -> None:
        if text := " ".join("".join(pieces).split()):
            blocks.append(text)
        pieces.clear()

    stack = [iter(nodes)]
    ends = [False]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                pieces.append(child)
            elif not skipped(child):
                if child.tag in BLOCKS:
                    close()
                elif child.tag in ("br", "td", "th"):
                    pieces.append(" ")
                stack.append(iter(child.children))
                ends.append(child.tag in BLOCKS)
                break
        else:
            stack.pop()
            if ends.pop():
                close()
    close()
    return blocks
