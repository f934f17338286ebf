"""Main text of web pages by wrapper induction.

Pages of one host that keep their text in the same kind of element share a template.
Each page is read as a tree of its elements, and simple tree matching aligns it with a
reference page.  A place is template if a large share of the different articles has
the same text there, or little more than links; any other is content.

Elements that never hold an article are left out beforehand: menus, headers, footers,
sidebars, scripts, styles and the like.  Names in class, id or role are a weaker sign
of them.  They don't count if they would leave the page without text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import checkpoint_base

LEAST_PAGES = 4               #: different articles that a host must have before equal texts are template
TEMPLATE_SHARE = 0.8          #: share of a host's different articles that have a template's text at its place
BROADCAST_CHARS = 50_000_000  #: size up to which what is known of the hosts goes to all tasks; more is joined by a shuffle

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe template svg math".split())
BLOCK = set("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
            "header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements that a start tag of the name closes if they are open in the same container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = set("table ul ol dl body article section div main aside nav header footer form blockquote td th".split())
NEVER_TEXT = set("head nav header footer aside menu dialog button select option".split()) | RAW
SELDOM_TEXT = set("form label search object".split())
#: Words in class, id or role that mark such parts of a page.
CHROME = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
             "footer header masthead menu modal nav navbar navigation newsletter notice notices outbrain popup promo promoted promotion related replies respond "
             "search share sharing sidebar signup skip social sponsor sponsored subscribe taboola toolbar widget".split())

#: Words that such a name may hold beside them; any other word makes it the name of something else.
PLAIN = set("area bar block body bottom box container content count entry form global group holder icon inner item left link links list main "
            "open outer page panel post posts right row section site slot space text title top unit user wrap wrapper".split())
LINK_SHARE = 0.6              #: share of an element's text in links that makes it a list of links
LINKS = "links"               #: what stands for the text of such an element
FEW_PLACES = 100              #: pairs of places up to which an equal text marks single elements; it decides on the speed of an alignment, not on how good it is
MOVES_AT_ONCE = 1 << 24       #: size of the part of an alignment that is held in memory

_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>=]+|=)*+)>|<[!?][^>]*>", re.DOTALL)
_NAMES = re.compile(r"(?<![\w:-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Page:
    """The elements of a page as a tree, and its text blocks in order, each at a node of its own."""

    def __init__(self, source: str):
        self.labels, self.parents = ["#"], [-1]
        self.doubt, self.filled = [0], [False]      # doubt: 2 for elements that never hold an article, 1 for those named like such
        self.blocks: list[tuple[int, str]] = []
        self.linked: dict[int, int] = {}            # letters in links of each block
        stack, parts, at, in_links = [(0, "#")], [], 0, 0

        def flush() -> None:
            nonlocal in_links
            text = html.unescape("".join(parts)) if parts else ""
            parts.clear()
            letters, in_links = in_links, 0
            if text := " ".join(text.split()):
                node = next(s for s, name in reversed(stack) if name in BLOCK or s == 0 or self.doubt[s])
                if self.filled[node]:
                    # text after other text of the element
                    node = self._add(node, "#text", 0)
                self.blocks.append((node, text))
                self.linked[node] = letters
                while node >= 0 and not self.filled[node]:
                    self.filled[node] = True
                    node = self.parents[node]

        def close(k: int) -> None:
            if any(name in BLOCK for _, name in stack[k:]):
                flush()
            del stack[k:]

        while tag := _TAG.search(source, at):
            parts.append(source[at:tag.start()])
            if any(name == "a" for _, name in stack[-4:]):
                in_links += len(parts[-1].strip())
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][1] == name), 0)
                if k:
                    close(k)
                continue
            if name in BLOCK:
                flush()
                # a paragraph ends where the next block begins
                k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][1] == "p" or stack[k][1] in CONTAINERS), 0)
                if k and stack[k][1] == "p":
                    close(k)
            if name in CLOSES:
                k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][1] in CLOSES[name] or stack[k][1] in CONTAINERS - {"td", "th"}), 0)
                if k and stack[k][1] in CLOSES[name]:
                    close(k)
            if name == "br":
                parts.append("\n")
            if name in VOID:
                continue
            node = self._element(stack[-1][0], name, tag[3])
            if name in RAW:
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
                continue
            if not tag[3].endswith("/"):
                stack.append((node, name))
        parts.append(source[at:])
        flush()
        self._judge()

    def _add(self, parent: int, label: str, doubt: int) -> int:
        self.labels.append(label)
        self.parents.append(parent)
        self.doubt.append(doubt)
        self.filled.append(False)
        return len(self.labels) - 1

    def _sums(self, of_blocks: dict[int, int]) -> list[int]:
        """What the blocks in each node's subtree add up to."""
        sums = [of_blocks.get(k, 0) for k in range(len(self.labels))]
        for k in range(len(sums) - 1, 0, -1):
            sums[self.parents[k]] += sums[k]
        return sums

    def _judge(self) -> None:
        """Settle which nodes are no part of the article (``chrome``), and which are lists of links."""
        while True:
            self.chrome, outermost = [False], []
            for k in range(1, len(self.labels)):
                above = self.chrome[self.parents[k]]
                self.chrome.append(above or self.doubt[k] > 0)
                if not above and self.doubt[k] == 1 and self.filled[k]:
                    outermost.append(k)
            if not outermost or not all(self.chrome[node] for node, _ in self.blocks):
                break
            for k in outermost:     # else nothing would be left of the page
                self.doubt[k] = 0
        chars = self.chars = self._sums({node: len(text) for node, text in self.blocks if not self.chrome[node]})
        links = self._sums({node: n for node, n in self.linked.items() if not self.chrome[node]})
        self.article, self.within_links = [False], [-1]
        for k in range(1, len(self.labels)):
            above = self.parents[k]
            self.article.append(self.article[above] or self.labels[k].split(".")[0] in ("article", "main") and not self.chrome[k])
            dense = links[k] >= LINK_SHARE * chars[k] > 0 and 2 * chars[k] < chars[0]
            self.within_links.append(self.within_links[above] if self.within_links[above] >= 0 else k if dense else -1)

    def layout(self) -> str:
        """The labels from the top down to the element that holds most of the text in blocks of its own."""
        below: dict[int, int] = {}      # the child with most text
        for k in range(len(self.labels) - 1, 0, -1):
            above = self.parents[k]
            if self.chars[k] and self.chars[k] >= self.chars[below.get(above, k)]:
                below[above] = k
        path, node = [], below.get(0)
        while node in below:
            path.append(self.labels[node])
            node = below[node]
        return "/".join(path)

    def _element(self, parent: int, name: str, attributes: str) -> int:
        """A new node below ``parent``, labelled with the element's name and classes."""
        given = sorted({w for m in _NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").split()}) if attributes else []
        parts = [{w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", g)} for g in given]
        named = any(words & CHROME and words <= CHROME | PLAIN for words in parts)
        whole = name in ("html", "body")
        in_article = any(self.labels[k].split(".")[0] in ("article", "main") for k in self._above(parent)) if name == "header" else False
        doubt = 2 if name in NEVER_TEXT and not in_article else 1 if name in SELDOM_TEXT or named and not whole and name not in ("article", "main") else 0
        # each page has one html and one body, whose classes tell of the page and not of the place
        label = name if whole else ".".join([name, *(re.sub(r"[^\w-]|\d+", "", w) for w in given)])
        return self._add(parent, label, doubt)

    def _above(self, node: int) -> Iterator[int]:
        while node >= 0:
            yield node
            node = self.parents[node]

    def tree(self) -> str:
        """Parent, label and a hash of the text of each node."""
        texts = {node: text_hash(text) for node, text in self.blocks if self.within_links[node] < 0}
        texts |= {k: text_hash(LINKS) for k in set(self.within_links) if k >= 0}
        return "\n".join(f"{p} {label} {texts.get(k, '')}" for k, (p, label) in enumerate(zip(self.parents, self.labels)))

    def main_blocks(self) -> list[tuple[int, str]]:
        """The blocks that are not in parts that never hold the article; only those in article elements if these have most text."""
        some = [(node, text) for node, text in self.blocks if not self.chrome[node]]
        inside = [(node, text) for node, text in some if self.article[node]]
        return inside if 2 * sum(len(text) for _, text in inside) >= self.chars[0] else some

    def place_texts(self) -> list[int]:
        """Hashes of the main blocks, with one for each list of links in place of its blocks."""
        blocks = self.main_blocks()
        lists = {self.within_links[node] for node, _ in blocks} - {-1}
        return [text_hash(text) for node, text in blocks if self.within_links[node] < 0] + [text_hash(LINKS)] * len(lists)

    def main_text(self, template: set[int]) -> str:
        """The main blocks without those at template nodes.

        In a row of plain table cells, constant ones name what varies beside them, so they stay with it.
        """
        blocks = self.main_blocks()
        cell = lambda node: self.labels[node].split(".")[0] in ("td", "th")
        if any(cell(node) for node in template):
            layout = {self.parents[self.parents[k]] for k in range(1, len(self.labels)) if self.filled[k] and cell(self.parents[k])}
            varying = {self.parents[node] for node, _ in blocks if cell(node) and node not in template} - layout
            template = {node for node in template if not (cell(node) and self.parents[node] in varying)}
        return "\n".join(text for node, text in blocks if node not in template and self.within_links[node] not in template)


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _read(tree: str) -> tuple[list[str], list[str], list[list[int]]]:
    """Labels, texts and children of a tree's nodes."""
    labels, texts, below = [], [], []
    for k, line in enumerate(tree.split("\n")):
        parent, label, text = line.split(" ")
        labels.append(label)
        texts.append(text)
        below.append([])
        if k:
            below[int(parent)].append(k)
    return labels, texts, below


_read_reference = lru_cache(maxsize=100)(_read)


def _moves(best: np.ndarray, xs: tuple[int, ...], gains: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What the best pairs are worth up to each position once ``xs`` have been added, and the last move to each: 0 skips an x, 1 a y, 2 pairs them."""
    moves = np.empty((len(xs), len(best) - 1), np.int8)
    for i, x in enumerate(xs):
        new = np.zeros_like(best)
        np.maximum.accumulate(np.maximum(best[1:], best[:-1] + gains(x)), out=new[1:])
        moves[i] = np.where(new[1:] == best[1:], 0, np.where(new[1:] == new[:-1], 1, 2))
        best = new
    return best, moves


def _line_up(xs: tuple[int, ...], length: int, gains: Callable[[int], np.ndarray]) -> tuple[int, list[tuple[int, int]]]:
    """The pairs of positions in ``xs`` and in a row of ``length`` that keep their order and are worth most together.

    ``gains`` tells what an x is worth with each of that row.  Moves are found part by part
    from the end, so that the memory for long rows stays bounded.
    """
    rows = max(MOVES_AT_ONCE // length, 1)
    starts, bests = range(0, len(xs), rows), [np.zeros(length + 1, np.int64)]
    for at in starts[:-1]:
        bests.append(_moves(bests[-1], xs[at:at + rows], gains)[0])
    value, pairs, j = 0, [], length - 1
    for at, best in zip(reversed(starts), reversed(bests)):
        best, moves = _moves(best, xs[at:at + rows], gains)
        value, i = max(value, int(best[-1])), len(moves) - 1
        while i >= 0 and j >= 0:
            move = moves[i, j]
            if move == 2:
                pairs.append((at + i, j))
            i, j = i - (move != 1), j - (move != 0)
    return value, pairs


def _heights(below: list[list[int]]) -> tuple[list[int], list[int]]:
    """The parent and the depth of each node."""
    above, depth = [-1] * len(below), [0] * len(below)
    for k, children in enumerate(below):
        for c in children:
            above[c], depth[c] = k, depth[k] + 1
    return above, depth


def align(page: str, reference: str) -> list[int]:
    """For each node of a page the node of the reference that simple tree matching pairs it with, or -1.

    Two nodes match if their labels are equal and their parents match; pairs keep
    the order of siblings.  The most pairs with equal texts count, then the most
    pairs.  Subtrees that look the same are compared once.  Texts that stand at few
    places matter only between the subtrees that share them; all others are compared
    without them (``plain``), which leaves few kinds of subtrees however long a page is.
    """
    one, other = _read(page), _read_reference(reference)
    counts, nodes = Counter(one[1]), defaultdict(list)
    for k, text in enumerate(other[1]):
        nodes[text].append(k)
    shared = counts.keys() & nodes.keys() - {""}
    often = {text for text in shared if counts[text] * len(nodes[text]) > FEW_PLACES}
    equal_text = len(one[0]) + 1
    numbers: dict[tuple, int] = {}
    shapes: list[tuple[str, str, tuple[int, ...]]] = []
    full: list[int] = []

    def number(labels: list[str], texts: list[str], below: list[list[int]], kept: set[str]) -> list[int]:
        out = [0] * len(labels)
        for k in range(len(labels) - 1, -1, -1):
            shape = labels[k], texts[k] if texts[k] in kept else "", tuple([out[c] for c in below[k]])
            if shape not in numbers:
                numbers[shape] = len(shapes)
                shapes.append(shape)
                full.append(1 + equal_text * bool(shape[1]) + sum(full[c] for c in shape[2]))
            out[k] = numbers[shape]
        return out

    plain_ones = number(*one, often) + number(*other, often)    # first, so that they have smaller numbers than what they are compared for
    ones, others = number(*one, shared), number(*other, shared)
    plain = dict(zip(ones + others, plain_ones)) | {k: k for k in plain_ones}

    # subtrees at one depth that share a text of few places
    partners: dict[int, set[int]] = defaultdict(set)
    (above, depth), (other_above, other_depth), met = _heights(one[2]), _heights(other[2]), set()
    for k, text in enumerate(one[1]):
        for b in nodes[text] if text in shared and text not in often else ():
            a = k
            while depth[a] > other_depth[b]:
                a = above[a]
            while other_depth[b] > depth[a]:
                b = other_above[b]
            while a >= 0 and (a, b) not in met:
                met.add((a, b))
                partners[ones[a]].add(others[b])
                a, b = above[a], other_above[b]

    def compared(x: int, y: int) -> tuple[int, int]:
        return (x, y) if y in partners.get(x, ()) else (plain[x], plain[y])

    # equal children at the start and end belong together in a best alignment; only those between are tried against each other
    between: dict[tuple[int, int], tuple[int, int]] = {}
    waiting = [compared(ones[0], others[0])]
    while waiting:
        a, b = waiting.pop()
        if a == b or (a, b) in between or shapes[a][0] != shapes[b][0]:
            continue
        xs, ys = shapes[a][2], shapes[b][2]
        least = min(len(xs), len(ys))
        start = next((i for i in range(least) if xs[i] != ys[i]), least)
        end = next((i for i in range(least - start) if xs[-1 - i] != ys[-1 - i]), least - start)
        between[a, b] = start, end
        some, others_there = set(xs[start:len(xs) - end]), set(ys[start:len(ys) - end])
        waiting.extend(product({plain[x] for x in some}, {plain[y] for y in others_there}))
        waiting.extend((x, y) for x in some for y in partners.get(x, set()) & others_there)

    values: dict[tuple[int, int], int] = {}
    pairs: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def worth(x: int, y: int) -> int:
        return full[x] if x == y else values.get((x, y), 0)

    def gains_with(ys: tuple[int, ...]) -> Callable[[int], np.ndarray]:
        """What a subtree is worth with each of ``ys``."""
        kinds, at = np.unique([plain[y] for y in ys], return_inverse=True)
        found, positions = {}, defaultdict(list)
        for j, y in enumerate(ys):
            positions[y].append(j)

        def gains(x: int) -> np.ndarray:
            if plain[x] not in found:
                found[plain[x]] = np.array([worth(plain[x], y) for y in kinds.tolist()], np.int64)
            row = found[plain[x]][at]
            for y in partners.get(x, set()) & positions.keys():
                row[positions[y]] = worth(x, y)
            return row
        return gains

    for a, b in sorted(between):  # a subtree has a smaller number than what it is part of
        (_, text, xs), (_, other_text, ys), (start, end) = shapes[a], shapes[b], between[a, b]
        inner_xs, inner_ys = xs[start:len(xs) - end], ys[start:len(ys) - end]
        value, inner = _line_up(inner_xs, len(inner_ys), gains_with(inner_ys)) if inner_xs and inner_ys else (0, [])
        values[a, b] = 1 + equal_text * (text == other_text != "") + value + sum(full[x] for x in xs[:start] + xs[len(xs) - end:])
        pairs[a, b] = [(i, i) for i in range(start)] + [(i + start, j + start) for i, j in inner] + [(len(xs) - i, len(ys) - i) for i in range(1, end + 1)]

    out, places = [-1] * len(ones), [(0, 0)]
    while places:
        a, b = places.pop()
        out[a] = b
        below, other_below = one[2][a], other[2][b]
        x, y = compared(ones[a], others[b])
        if x == y:
            places.extend(zip(below, other_below))
        else:
            places.extend((below[i], other_below[j]) for i, j in pairs[x, y])
    return out


def same_texts(page: str, reference: str) -> dict[int, int]:
    """The nodes of a page whose text the reference has at the same place, with the reference's nodes."""
    texts, other_texts = _read(page)[1], _read_reference(reference)[1]
    return {a: b for a, b in enumerate(align(page, reference)) if b >= 0 and texts[a] and texts[a] == other_texts[b]}


def page_host(url: str = "url"):
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _for_all_tasks(frame: DataFrame) -> DataFrame:
    """The rows of a small table, kept, and broadcast in joins unless they are too large for that."""
    frame = frame.checkpoint()
    chars = frame.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(frame) if chars <= BROADCAST_CHARS else frame


def induce_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``templates`` of hosts that have any: reference trees, each with its ``nodes`` whose text is template.

    Here a host is its name and a layout, as pages of different layouts have
    different templates.  Pages with the same main text are copies of one article
    and count once.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                found = [Page(source or "") for source in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{host} {p.layout()}" for host, p in zip(part.column("host").to_pylist(), found)]), pa.array([p.tree() for p in found], pa.string()),
                    pa.array([p.place_texts() for p in found], pa.list_(pa.int64()))], names=["host", "tree", "texts"])

    checkpoint_base(pages.sparkSession)
    trees = pages.select("host", "html").where("host != ''").mapInArrow(reduce, "host string, tree string, texts array<long>").where("size(texts) > 0")
    articles = trees.groupBy("host", F.xxhash64("texts").alias("article")).agg(F.max(F.struct("tree", "texts")).alias("page")).select("host", "page.*").checkpoint()

    # a template's text is on a large share of the articles wherever it stands, so most hosts and texts need no alignment
    totals = articles.groupBy("host").agg(F.count("*").alias("articles"))
    often = articles.select("host", F.explode(F.array_distinct("texts")).alias("text")).groupBy("host", "text").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    often = often.join(totals, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("articles"))
    hosts = _for_all_tasks(often.groupBy("host").agg(F.max("articles").alias("articles"), F.collect_list("text").alias("often")))
    articles = articles.join(hosts, "host").withColumn("found", F.array_intersect("texts", "often"))

    # for each such text the page that has it and most of the others: one page for all of them, if there is such a page
    fullest = F.max(F.struct(F.size("found"), F.length("tree"), "tree"))["tree"].alias("reference")
    references = articles.select("host", "tree", "found", F.explode("found").alias("text")).groupBy("host", "text").agg(fullest)
    references = _for_all_tasks(references.select("host", "reference", F.xxhash64("reference").alias("key")).distinct())

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                rows = [(host, total, key, node) for host, total, key, tree, reference in zip(*(part.column(c).to_pylist() for c in ("host", "articles", "key", "tree", "reference")))
                        for node in same_texts(tree, reference).values()]
                yield pa.RecordBatch.from_pylist([dict(zip(("host", "articles", "key", "node"), r)) for r in rows], pa.schema(
                    [("host", pa.string()), ("articles", pa.int64()), ("key", pa.int64()), ("node", pa.int32())]))

    places = articles.select("host", "articles", "tree").join(references, "host").mapInArrow(aligned, "host string, articles long, key long, node int")
    nodes = places.groupBy("host", "articles", "key", "node").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_SHARE * F.col("articles"))
    nodes = nodes.groupBy("host", "key").agg(F.collect_list("node").alias("nodes"))
    name, layout = F.substring_index("host", " ", 1).alias("host"), F.substring_index("host", " ", -1).alias("layout")
    found = nodes.join(references, ["host", "key"]).select(name, F.struct(layout, "reference", "nodes").alias("template"))
    return found.groupBy("host").agg(F.collect_list("template").alias("templates"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``; further columns are ignored).

    Returns ``page_id``, ``url`` and ``text``: blocks in page order with a line
    end between them, white space within a block as one space, character
    references decoded.  A null or empty page has the empty text.  Pages without
    a host, and hosts with fewer than LEAST_PAGES different articles, have no
    template; only the kind of their elements counts.  Repeated rows come back
    repeated.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), page_host().alias("host"))
    checkpoint_base(pages.sparkSession)
    templates = _for_all_tasks(induce_templates(pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = []
                for source, templates_of_host in zip(*(part.column(c).to_pylist() for c in ("html", "templates"))):
                    page = Page(source or "")
                    fitting = [t for t in templates_of_host or [] if t["layout"] == page.layout()]
                    tree = page.tree() if fitting else ""
                    texts.append(page.main_text({k for t in fitting for k, place in same_texts(tree, t["reference"]).items() if place in t["nodes"]}))
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.join(templates, "host", "left").mapInArrow(run, "page_id long, url string, text string")
