"""The main text of web pages, found by scoring the page's tree.

Every paragraph gives its container, and half to the container above, points for its length
and commas, less the share of its text in links. The article around the best container is
kept, with those beside it that aren't mostly links; on a page that marks no article, everything but the parts that are mostly links. Parts
that are never content are left out: menus, headers, footers, sidebars, forms, adverts,
notices and comments.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm.text import add_columns

# Comments, declarations and elements of raw text are markup as a whole. An unclosed one runs
# to the end of the page, as browsers read it.
_MARKUP = regex.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|title|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?/][^>]*>",
    regex.S | regex.I,
)
_NAMED = regex.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", regex.I)

#: Elements that never hold an article's text.
DROPPED = frozenset("nav header footer aside button select option input label dialog menu head object canvas audio video".split())
#: Words in class, id or role that mark the same, unless they mark most of the page's text: many
#: wrappers of an article are named for a part they hold or for the tool that made them. Names
#: such as has-sidebar and comments-open tell a state and mark nothing.
DROPPED_NAMES = regex.compile(
    r"(?<![a-z])(?<!(?:has|with|without|no)[-_])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|search|share|sharing|sidebar|signup|social|sponsor(?:ed)?"
    r"|subscribe|toolbar|widget)(?![a-z]|[-_](?:open|closed|enabled|disabled)(?![a-z]))",
    regex.I,
)
#: Of these, words for parts that often hold more text than the article and don't wrap it.
OWN_TEXT = frozenset("ad ads advert adverts advertisement comment comments consent cookie cookies disqus replies".split())
KEPT_TAGS = frozenset("html body main article".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section"
    " table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag ends these open elements, unless one of the bounds lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre blockquote li td dd".split())


class Node:
    __slots__ = ("tag", "parent", "dropped", "score", "linked", "size", "items", "letters", "links", "marks")

    def __init__(self, tag: str, parent: Node | None, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped, self.marks = tag, parent, tag in DROPPED, marks
        self.score, self.linked, self.size = 0.0, 0, 0
        self.letters, self.links = 0, 0
        self.items: list[Node | str] = []


def parse(html: str) -> Node:
    """A tree of elements and text; unclosed elements end as browsers end them."""
    root = here = Node("root", None)
    end = 0
    opened: Counter[str] = Counter()

    def closed(upto: Node) -> Node:
        """End all open elements down from ``upto``; what follows belongs to its parent."""
        at = here
        while at is not upto.parent:
            opened[at.tag] -= 1
            at = at.parent
        return at

    for tag in _MARKUP.finditer(html):
        if tag.start() > end:
            here.items.append(html[end : tag.start()])
        end = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if tag[2]:
            if opened[name]:
                at = here
                while at.tag != name:
                    at = at.parent
                here = closed(at)
            continue
        if name in BLOCKS and opened["p"]:
            at = here
            while at.parent and at.tag not in BLOCKS and at.tag not in DROPPED and at.tag != "form":
                at = at.parent
            if at.tag == "p":
                here = closed(at)
        if name in CLOSES and any(opened[t] for t in CLOSES[name][0]):
            ends, bounds = CLOSES[name]
            at = here
            while at.parent and at.tag not in ends and at.tag not in bounds:
                at = at.parent
            if at.tag in ends:
                here = closed(at)
        named = " ".join(a or b or c for a, b, c in _NAMED.findall(tag[4])) if "=" in tag[4] else ""
        marks = frozenset(DROPPED_NAMES.findall(named.lower())) if named and name not in KEPT_TAGS else frozenset()
        node = Node(name, here, marks | {"form"} if name == "form" else marks)
        here.items.append(node)
        if name not in VOID and not tag[4].endswith("/"):
            here = node
            opened[name] += 1
    if end < len(html):
        here.items.append(html[end:])
    return root


def blocks(node: Node) -> Iterator[tuple[Node, str, int]]:
    """(container, text, letters in links) of each block below ``node``, in page order."""
    parts: list[str] = []
    linked = 0
    holder = node
    # Each open element with the next of its items, whether it is in a link, and its block.
    stack: list[tuple[Node, int, bool, Node]] = [(node, 0, node.tag == "a", node)]
    while stack:
        at, i, link, block = stack.pop()
        if i == len(at.items):
            if at.tag in BLOCKS or not stack:
                if text := " ".join("".join(parts).split()):
                    yield holder, text, linked
                parts, linked = [], 0
                holder = stack[-1][3] if stack else node
            continue
        stack.append((at, i + 1, link, block))
        item = at.items[i]
        if isinstance(item, str):
            parts.append(unescape(item))  # before joining: a reference doesn't go on behind a tag
            linked += len(" ".join(parts[-1].split())) if link else 0
        elif item.tag in ("br", "hr", "img"):
            parts.append(" ")
        elif not item.dropped:
            if item.tag in BLOCKS:
                if text := " ".join("".join(parts).split()):
                    yield holder, text, linked
                parts, linked, holder = [], 0, item
            stack.append((item, 0, link or item.tag == "a", item if item.tag in BLOCKS else block))


def weigh(root: Node) -> list[Node]:
    """Nodes outside dropped parts in page order, with the letters below each and those in links."""
    nodes, stack = [], [(root, False)]
    while stack:
        node, link = stack.pop()
        link = link or node.tag == "a"
        node.letters = sum(len("".join(unescape(item).split())) for item in node.items if isinstance(item, str))
        node.links = node.letters if link else 0
        nodes.append(node)
        stack.extend((item, link) for item in reversed(node.items) if isinstance(item, Node) and not item.dropped)
    for node in nodes[:0:-1]:
        node.parent.letters += node.letters
        node.parent.links += node.links
    return nodes


def drop_marked(root: Node) -> None:
    """Drop forms and parts marked by name, but no part and no word that marks most of the text.

    Parts with text of their own go first, unless the page has no other text, so that a long
    discussion doesn't outweigh the article.
    """
    for own in (True, False):
        nodes = weigh(root)
        marks = {n: found for n in nodes if (found := frozenset(m for m in n.marks if (m in OWN_TEXT) == own))}
        if not marks:
            continue
        total = root.letters - root.links
        most = total - 1 if own else total / 2
        marks = {n: found for n, found in marks.items() if n.letters - n.links <= most or not total}
        held: Counter[str] = Counter()
        above: dict[Node, frozenset[str]] = {}
        for n in nodes:
            outer = above.get(n.parent, frozenset())
            found = marks.get(n, frozenset())
            for mark in found - outer:
                held[mark] += n.letters - n.links
            above[n] = outer | found
        for n, found in marks.items():
            n.dropped = any(held[mark] <= most or not total for mark in found)


def without_links(root: Node, best: Node) -> list[str]:
    """Blocks of the page but those of parts that are mostly links; ``best`` and headings stay whole.

    A part that is mostly links may hold text of its own, so its blocks are judged one by one.
    """
    opened = {root} - {best}
    at = best.parent
    while at:
        opened.add(at)
        at = at.parent
    for node in weigh(root):
        if node.parent in opened and node is not best and node.tag not in HEADINGS and 2 * node.links > node.letters:
            opened.add(node)
    return [text for holder, text, linked in blocks(root) if holder not in opened or 2 * linked <= len(text)]


def main_text(html: str | None) -> str:
    """Blocks of the main text joined by line feeds; empty if the page has none."""
    if not html:
        return ""
    root = parse(html)
    drop_marked(root)
    scored: dict[int, Node] = {}
    for holder, text, linked in blocks(root):
        container = holder.parent if holder.parent and holder.tag in PARAGRAPHS else holder
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1.0, linked / len(text)))
        for share in (1.0, 0.5):
            if container is None:
                break
            container.score += points * share
            container.size, container.linked = container.size + len(text), container.linked + linked
            scored[id(container)] = container
            container = container.parent
    if not scored:
        return ""
    best = max(scored.values(), key=lambda n: n.score * (1 - min(1.0, n.linked / max(1, n.size))))
    article = best
    while article and article.tag not in ("article", "main"):
        article = article.parent
    if not article:
        return "\n".join(without_links(root, best))
    weigh(root)
    beside = [n for n in article.parent.items if isinstance(n, Node) and n.tag == article.tag and not n.dropped]
    return "\n".join(text for n in beside if n is article or 2 * n.links <= n.letters for _, text, _ in blocks(n))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Append ``text``, the page's main text, and ``n_chars``, its code points.

    A null or empty page, or one without text, has an empty text.
    """
    place = pages.columns.index(html)

    def make() -> Callable:
        def work(rows: pa.RecordBatch) -> list:
            texts = [main_text(h) for h in rows.column(place).to_pylist()]
            return [texts, list(map(len, texts))]

        return work

    return add_columns(pages, make, "text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).drop("html")
