"""Main text of web pages by composite text density.

The density of a node is its characters per tag, lowered where much of its text is links. The node
whose children have the largest sum of densities is the heart of the article. Beside it, the article
has the parts of the page that are at least as dense as the thinnest element around the heart.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from math import e, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.llm.shared import map_batches

_TOKEN = re.compile(
    r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]|"[^"]*"|'[^']*')*+>|[^>]*>)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

#: Elements without an end tag, and elements whose content is raw text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
#: Elements that are never part of an article's text.
LEFT_OUT = frozenset("head script style textarea title noscript iframe xmp noembed noframes template "
                     "nav footer aside form button select dialog menu svg canvas object".split())
#: Whole class names, ids and roles of page furniture, in lower case with hyphens between words.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising ad-container ad-wrapper ad-slot ad-banner banner sponsor "
    "sponsored promo promotion nav navbar navigation nav-menu main-nav main-menu site-nav site-navigation "
    "main-navigation post-navigation menu breadcrumb breadcrumbs sidebar side-bar complementary contentinfo "
    "footer site-footer page-footer header-menu site-header alert popup pop-up modal overlay newsletter "
    "newsletter-signup subscribe subscription signup sign-up login search search-form searchform share sharing "
    "share-buttons social social-links social-media social-share related related-posts related-articles "
    "related-stories related-links recommended recommendations pagination pager widget widget-area toolbar "
    "masthead hidden".split())
#: The same for what can be longer than the article but never holds it.
REMARKS = frozenset(
    "comment comments comment-list commentlist comments-area comment-section comments-section post-comments "
    "respond disqus disqus-thread notice notices cookie cookies cookie-notice cookie-banner cookie-bar "
    "cookie-consent cookie-policy cookie-law-info-bar consent consent-banner gdpr gdpr-banner".split())
#: Elements that stand on lines of their own.
BLOCKS = frozenset(
    "html body address article blockquote center dd details div dl dt fieldset figcaption figure h1 h2 h3 "
    "h4 h5 h6 header hgroup hr li main ol p pre section summary table tbody td tfoot th thead tr ul "
    "caption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header hgroup".split())
#: A start tag ends these open elements, searched up to the nearest of the others.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}


@dataclass(slots=True)
class Node:
    tag: str
    parent: int
    left_out: bool
    may_hold_article: bool = False  # although it is left out
    parts: list[str | int] = field(default_factory=list)  # texts and numbers of child nodes
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0


def _furniture(tag: str, attributes: str, inside: set[str]) -> tuple[bool, bool]:
    """Whether an element looks like page furniture, and whether it may hold the article all the same."""
    if tag in LEFT_OUT or tag == "header" and not inside & {"article", "main"}:
        return True, tag == "form"
    found = {name.lower(): value.strip("\"'") for name, value in reversed(_ATTRIBUTE.findall(attributes))}
    names = set()
    if tag not in ("html", "body", "article", "main"):
        for value in filter(None, map(found.get, ("class", "id", "role"))):
            names.update(re.sub(r"(?<=[a-z])(?=[A-Z])|_+", "-", value).lower().split())
    if names & REMARKS:
        return True, False
    unseen = "hidden" in found or found.get("aria-hidden", "").lower() == "true"
    return (True, True) if unseen or names & FURNITURE else (False, False)


def parse(html: str) -> list[Node]:
    """The page's nodes in page order; the first is the root. End tags may be missing or misplaced."""
    nodes, stack, at = [Node("", 0, False)], [0], 0

    def close(wanted: set[str], until: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[depth]].tag
            if tag in wanted:
                del stack[depth:]
                return
            if tag in until:
                return

    def text(part: str) -> None:
        if part:
            nodes[stack[-1]].parts.append(unescape(part))

    while found := _TOKEN.search(html, at):
        text(html[at:found.start()])
        at = found.end()
        ending, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ending:
            close({tag}, {"td", "th", "table"} - {tag} if tag not in BLOCKS else {"table"} - {tag}
                  if tag in ("td", "th", "tr") else set())
            continue
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            close({"p"}, {"td", "th", "table", "button"})
        inside = {nodes[i].tag for i in stack} if tag == "header" else set()
        nodes.append(Node(tag, stack[-1], *_furniture(tag, attributes, inside)))
        nodes[stack[-1]].parts.append(len(nodes) - 1)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            stack.append(len(nodes) - 1)
    text(html[at:])
    return nodes


def _measure(nodes: list[Node]) -> None:
    """Sum up characters, tags and links from the leaves; furniture counts as absent.

    Furniture with more text outside links than all of the page around it holds the article. It is
    then no longer left out, nor is what it stands in.
    """
    most, holder = 0, 0
    for node in nodes:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        if node.left_out and not node.may_hold_article:
            node.chars = node.tags = node.link_chars = node.link_tags = 0
            continue
        node.chars += sum(len("".join(part.split())) for part in node.parts if isinstance(part, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.left_out:
            if node.chars - node.link_chars > most:
                most, holder = node.chars - node.link_chars, i
            node.chars = node.tags = node.link_chars = node.link_tags = 0
        elif i:
            above = nodes[node.parent]
            above.chars += node.chars
            above.tags += node.tags + 1
            above.link_chars += node.link_chars
            above.link_tags += node.link_tags
    around = []
    while holder:
        around.append(nodes[holder])
        holder = nodes[holder].parent
    if (most > nodes[0].chars - nodes[0].link_chars
            and all(node.may_hold_article or not node.left_out for node in around)):
        for node in around:
            node.left_out = False
        _measure(nodes)


def density(node: Node, body: Node) -> float:
    """Characters per tag, adjusted by the share of links in the node and in the whole body."""
    if not node.chars:
        return 0.0
    tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
    plain = max(node.chars - node.link_chars, 1)
    base = log(node.chars / plain * links + body.link_chars / max(body.chars, 1) * node.chars + e)
    return node.chars / tags * log(max(node.chars / links * tags / link_tags, 1), base)


def _leave_out_thin_parts(nodes: list[Node]) -> None:
    """Leave out what is neither the article's heart nor as dense as the threshold.

    The threshold is the least density on the path from the heart up to the body. Beside that path,
    denser elements are searched for a heart of their own, and headings before the path stay.
    """
    top = next((i for i, node in enumerate(nodes) if node.tag == "body"), 0)
    absent: list[bool] = []
    for i, node in enumerate(nodes):
        absent.append(node.left_out or i > 0 and absent[node.parent])
    densities = [0.0 if gone else density(node, nodes[top]) for node, gone in zip(nodes, absent)]
    sums = [0.0] * len(nodes)
    hearts = list(range(len(nodes)))  # of each node's subtree

    def rank(i: int) -> tuple[float, float, int]:
        return sums[i], densities[i], -i

    for i in range(len(nodes) - 1, -1, -1):
        below = (hearts[part] for part in nodes[i].parts if isinstance(part, int))
        sums[i] = sum(densities[part] for part in nodes[i].parts if isinstance(part, int))
        hearts[i] = max((i, *below), key=rank)

    def path(start: int, end: int) -> list[int]:
        found = [start]
        while found[-1] != end:
            found.append(nodes[found[-1]].parent)
        return found

    threshold = min(densities[i] for i in path(hearts[0], 0) if i >= top or i == hearts[0])
    todo = [0]
    while todo:
        end = todo.pop()
        way = path(hearts[end], end)
        while len(way) > 1 and nodes[way[0]].tag not in BLOCKS:
            del way[0]
        for inner, outer in zip(way, way[1:]):
            before = True
            for at, part in enumerate(nodes[outer].parts):
                if part == inner:
                    before = False
                elif isinstance(part, str):
                    if density(Node("", 0, False, chars=len("".join(part.split()))), nodes[top]) < threshold:
                        nodes[outer].parts[at] = " "
                elif densities[part] >= threshold:
                    todo.append(part)
                elif not (before and nodes[part].tag in HEADINGS):
                    nodes[part].left_out = True


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space inside a block as single spaces.

    Character references are decoded. A NULL or empty page, and one without text, gives an empty
    string. Nothing inside the article's heart is left out but page furniture.
    """
    nodes = parse(html or "")
    _measure(nodes)
    _leave_out_thin_parts(nodes)
    lines: list[list[str]] = [[]]
    todo: list[str | int | None] = [0]
    while todo:
        part = todo.pop()
        if part is None:
            lines.append([])
        elif isinstance(part, str):
            lines[-1].append(part)
        elif not nodes[part].left_out:
            block = nodes[part].tag in BLOCKS
            if block:
                lines.append([])
                todo.append(None)
            elif nodes[part].tag == "br":
                lines[-1].append(" ")
            todo.extend(reversed(nodes[part].parts))
    return "\n".join(filter(None, (" ".join("".join(line).split()) for line in lines)))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url, ``text`` and its length ``n_chars`` in code points."""
    id_type = pages.schema[id_col].dataType.simpleString()

    def extract(keys: list[dict], pages: list[str | None]) -> dict[str, list]:
        texts = [main_text(page) for page in pages]
        return {"key": keys, "text": texts, "n_chars": list(map(len, texts))}

    found = map_batches(
        pages.select(F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("key"), html_col),
        f"key struct<id: {id_type}, url: string>, text string, n_chars long", extract)
    return found.select(F.col("key.id").alias(id_col), F.col("key.url").alias(url_col), "text", "n_chars")
