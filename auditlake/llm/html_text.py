"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each at the end of a path of tags from the
root. Text length and punctuation are summed per path; running prose has much
of both per node, menus and notices have little. The two ratios are smoothed over the page order,
fused, and held against a threshold; the nodes of the paths above it mark the
content. The main text is the marked text and the headings, short paragraphs, lists
and tables that stand between it or directly in the smallest container around it. Headings and paragraphs directly in a
larger container around it belong too, as introductions often do, and so does
all such text of an article element. Elements that name
themselves as something else (menus, forms, adverts, comments) are left out before,
unless most of the page's running text is in them and no article element stands
beside them: many sites put a whole page into one form.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from auditlake.llm.texts import map_texts

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+>|[^>]*+>)|<[!?/][^>]*+>", re.S
)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\s(hidden)(?=[\s/>])""", re.I)
PUNCTUATION = ".,;:!?、。，！？"

# Elements whose content is no text of the page.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "object"}
# Elements that are rarely the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head", "fieldset"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Elements that arrange others; text of its own makes none of them a paragraph.
CONTAINERS = {"", "html", "body", "main", "article", "section", "div", "center"}
# Words in class, id or role that name something other than the article.
NOT_ARTICLE = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr header menu menubar modal nav navbar navigation newsletter notice notification pagination popup promo promotion "
    "related replies respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)
# An opening tag of the key ends an open element of the values.
ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Two words, or two characters of a script that puts no spaces between words.
RUNNING = re.compile(r"\w\W+\w|[\u0e00-\u0eff\u3040-\u9fff]{2}")


def _names_other(attributes: str) -> bool:
    for m in ATTRIBUTE.finditer(attributes):
        if m[5] or m[1].lower() == "hidden":
            return True
        value = (m[2] or m[3] or m[4] or "").lower()
        if m[1].lower() == "aria-hidden":
            if value == "true":
                return True
        elif not NOT_ARTICLE.isdisjoint(re.split(r"[\s_-]+", value)):
            return True
    return False


def _blocks(html: str):
    """Blocks in page order, ``(node, text, characters inside links)``, each node's ``(parent, tag, depth)``, and the nodes that name themselves as something else."""
    nodes, named = [(-1, "", 0)], []
    stack, is_open = [0], Counter()
    blocks, text, linked, in_link, at = [], [], 0, False, 0

    def close():
        nonlocal text, linked
        joined = " ".join("".join(text).split())
        if joined:
            blocks.append((stack[-1], joined, linked))
        text, linked = [], 0

    def add(piece: str):
        nonlocal linked
        if piece:
            piece = unescape(piece)
            text.append(piece)
            linked += len(piece) if in_link else 0

    while m := TAG.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        end, tag = m[1], m[2].lower()
        if tag in RAW and not end:
            if not m[3].endswith("/>"):
                closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = closing.end() if closing else len(html)
            continue
        if tag in INLINE:
            in_link = not end if tag == "a" else in_link
            continue
        if tag in ("br", "wbr", "img"):
            text.append(" " if tag == "br" else "")
            continue
        close()
        in_link = False
        if end:
            while is_open[tag]:  # an end without a start closes nothing
                ended = nodes[stack.pop()][1]
                is_open[ended] -= 1
                if ended == tag:
                    break
            continue
        if tag in VOID:
            continue
        if nodes[stack[-1]][1] in ENDS.get(tag, ()) or nodes[stack[-1]][1] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            is_open[nodes[stack.pop()][1]] -= 1
        nodes.append((stack[-1], tag, len(stack)))
        stack.append(len(nodes) - 1)
        is_open[tag] += 1
        if tag in ASIDE or tag not in ("html", "body", "main", "article") and _names_other(m[3]):
            named.append(stack[-1])
    add(html[at:])
    close()
    return blocks, nodes, named


def _marked(paths: list[int], blocks: list) -> tuple[set[int], dict[int, list[int]]]:
    """The paths whose fused ratio reaches the threshold, and the sums of every path."""
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])  # nodes, characters outside links, punctuation, characters
    for p, (_, text, linked) in zip(paths, blocks):
        of = sums[p]
        of[0] += 1
        of[1] += max(0, len(text) - linked)
        of[2] += sum(map(text.count, PUNCTUATION))
        of[3] += len(text)
    ratios = np.array([(sums[p][1] / sums[p][0], sums[p][2] / sums[p][0] + 0.1) for p in paths])
    smooth = np.array([0.25, 0.5, 0.25])
    smoothed = np.stack([np.convolve(np.pad(r, 1, mode="edge"), smooth, "valid") for r in ratios.T])
    fused = smoothed[0] * smoothed[1]
    by_path: dict[int, list[float]] = defaultdict(list)
    for p, value in zip(paths, fused):
        by_path[p].append(value)
    threshold = min(fused.std(), fused.max())
    content = {p for p, values in by_path.items() if np.mean(values) >= threshold} or set(paths)
    return content, sums


def _without_named(blocks: list, nodes: list, named: list[int]) -> list:
    """The blocks outside ``named`` elements.

    Taken from the smallest on, such an element stays if it holds most of the running text outside links then left,
    unless an article or main element with text stands beside it.
    """
    if not named:
        return blocks
    mass = [0] * len(nodes)
    for node, text, linked in blocks:
        if RUNNING.search(text):
            mass[node] += max(0, len(text) - linked)
    for node in range(len(nodes) - 1, 0, -1):
        mass[nodes[node][0]] += mass[node]

    # Nodes are numbered in page order, so those below a node follow it up to its last one.
    last, nearest = list(range(len(nodes))), [-1] * len(nodes)  # nearest: the named element that a node is or lies in
    for node in range(len(nodes) - 1, 0, -1):
        last[nodes[node][0]] = max(last[nodes[node][0]], last[node])
    names = set(named)
    for node in range(1, len(nodes)):
        nearest[node] = node if node in names else nearest[nodes[node][0]]
    running = sorted({node for node, text, _ in blocks if RUNNING.search(text)})
    articles = [n for n, (_, tag, _) in enumerate(nodes) if tag in ("article", "main") and bisect_left(running, n) < bisect_right(running, last[n])]

    def beside_article(node: int) -> bool:
        below = lambda outer: outer < node <= last[outer]
        return any(not below(a) and (nearest[a] < 0 or below(nearest[a])) for a in articles)

    gone = set()
    for node in sorted(named, key=lambda n: (mass[n], -n)):
        held = mass[node]
        if 2 * held <= mass[0] or beside_article(node):
            gone.add(node)
            while held and node >= 0:
                mass[node] -= held
                node = nodes[node][0]
    out = [False] * len(nodes)
    for node in range(1, len(nodes)):
        out[node] = node in gone or out[nodes[node][0]]
    return [b for b in blocks if not out[b[0]]]


def main_text(html: str) -> str:
    """Main text of a page, one line per block; empty if there is none."""
    blocks, nodes, named = _blocks(html)
    if not blocks:
        return ""

    # Paths are numbered: written out, those of deeply nested elements would take far more room than the page.
    numbers: dict[tuple[int, str], int] = {}
    node_paths = [0]
    for parent, tag, _ in nodes[1:]:
        node_paths.append(numbers.setdefault((node_paths[parent], tag), len(numbers) + 1))
    blocks = _without_named(blocks, nodes, named)
    if not blocks:
        return ""
    paths = [node_paths[node] for node, _, _ in blocks]
    content, sums = _marked(paths, blocks)

    arranging = CONTAINERS | {"td"}
    marked = [i for i, p in enumerate(paths) if p in content]
    held = [0] * len(nodes)  # marked blocks in a node
    for i in marked:
        held[blocks[i][0]] += 1
    for node in range(len(nodes) - 1, 0, -1):
        held[nodes[node][0]] += held[node]
    around = {n for n, (_, tag, _) in enumerate(nodes) if held[n] == len(marked) and tag in arranging}
    smallest = max(around)
    if not any(nodes[n][1] == "td" for n in around):  # the cells hold data, not parts of the page
        arranging = CONTAINERS
    container, in_article = [0], [False]  # of each node: the innermost one, and whether an article around all marked text holds it
    for node, (parent, tag, _) in enumerate(nodes[1:], 1):
        container.append(node if tag in arranging else container[parent])
        in_article.append(in_article[parent] or tag == "article" and node in around)

    def menu(p: int) -> bool:  # paths of list entries that are links and nothing else
        return sums[p][0] > 2 and sums[p][1] < 0.1 * sums[p][3]

    def belongs(i: int) -> bool:
        node = blocks[i][0]
        if paths[i] in content:
            return True
        if menu(paths[i]) or nodes[node][1] in arranging and node != smallest:
            return False
        holder = container[node]
        if marked[0] < i < marked[-1] or holder == smallest or in_article[node]:
            return True
        # Below an article that lies directly in the page's body, the page's own small print begins.
        return holder in around and nodes[node][1] in PARAGRAPHS and (i < marked[0] or nodes[holder][1] not in ("", "html", "body"))

    return "\n".join(text for i, (_, text, _) in enumerate(blocks) if belongs(i))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without ``html`` but with ``main_text``; a null page counts as empty and gives an empty text."""
    read = map_texts(pages, html, lambda page: main_text(page.decode("utf-8", "replace")), StringType(), pa.string())
    return read.select(*(F.col("row")[c].alias(c) for c in pages.columns if c not in (html, "main_text")), F.col("value").alias("main_text"))
