"""Extract a web page's main text by composite text density over its elements."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold no main text, wherever they stand.
ASIDE = {"nav", "aside", "footer", "button", "select", "dialog", "menu", "head", "object", "audio", "video", "canvas"} | RAW
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
#: Words in a class or id that hint at what surrounds an article, and names by which an element says that it is one.
SURROUNDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disclaimer|disqus|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|responses|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
CONTENT = re.compile(r"(?:^|\s)(?:article|content|entry|main|post|story|text)(?=$|\s)", re.I)
#: Blocks of text: a hint in their names counts only outside the part of the page with the densest text.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "pre", "blockquote", "figcaption", "header"} | INLINE
#: A part that hints name is main text all the same if it has so many times the text of all parts without hints.
OUTWEIGHS = 10
#: An open element that the start of another one ends, and where the search for it stops.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BORDERS = {"ul", "ol", "dl", "table", "select", "html"}
TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?=[\s=/]|$)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
SPACE = re.compile(r"[\x20\x09-\x0D]+")


class Node:
    __slots__ = ("name", "parent", "children", "skipped", "hinted", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: Node | None, skipped: bool = False):
        self.name, self.parent, self.skipped, self.hinted = name, parent, skipped, False
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def marks(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element can't hold main text, and whether its name hints that it stands around an article."""
    aside, hinted, content = name in ASIDE, name in ("form", "header"), False
    for key, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value, key = "".join(values), key.lower()
        aside |= key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value.lower() in ROLES
        if key in ("class", "id"):
            hinted, content = hinted or bool(SURROUNDS.search(value)), content or bool(CONTENT.search(value))
    return aside, hinted and not content


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's tree and its elements in order of their start; unclosed elements end where browsers end them."""
    root = Node("html", None)
    stack, nodes, at = [root], [root], 0

    def close(names: set[str], borders: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in names:
                del stack[depth:]
                return
            if stack[depth].name in borders:
                return

    while tag := TAG.search(page, at):
        if tag.start() > at and not stack[-1].skipped:
            stack[-1].children.append(page[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            close({name}, {"table", "td", "th"} - {name} if name in INLINE or name == "p" else set())
            continue
        if name not in INLINE:
            close({"p"}, {"td", "th", "table", "object"})
        if name in ENDS:
            close(ENDS[name], BORDERS)
        if name in ("html", "body"):
            continue
        aside, hinted = marks(name, tag[3])
        node = Node(name, stack[-1], stack[-1].skipped or aside)
        node.hinted = hinted
        stack[-1].children.append(node)
        nodes.append(node)
        if name in RAW and not tag[3].endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            stack.append(node)
    if at < len(page) and not stack[-1].skipped:
        stack[-1].children.append(page[at:])
    return root, nodes


def count(nodes: list[Node]) -> None:
    """Give each element its characters and tags, and those of the links in it."""
    for node in nodes:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
    for node in reversed(nodes):
        if node.skipped:
            continue
        node.chars += sum(len(SPACE.sub("", c)) for c in node.children if isinstance(c, str))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            for part in ("chars", "link_chars", "link_tags"):
                setattr(node.parent, part, getattr(node.parent, part) + getattr(node, part))
            node.parent.tags += node.tags + 1


def follow_hints(root: Node, nodes: list[Node]) -> None:
    """Skip larger parts that their names call surroundings, unless nearly all of the page's text is in them."""
    tops, covered = [], set()
    for node in nodes:
        if node.parent in covered:
            covered.add(node)
        elif node.hinted and not node.skipped and node.name not in TEXT_BLOCKS:
            tops.append(node)
            covered.add(node)
    text = lambda node: node.chars - node.link_chars
    plain = text(root) - sum(map(text, tops))
    for node in tops:
        node.skipped = text(node) <= OUTWEIGHS * plain
    for node in nodes:
        node.skipped |= node.parent is not None and node.parent.skipped


def weigh(root: Node, nodes: list[Node]) -> None:
    """Give each element its density, characters by tags made less by links, and the sum of its children's."""
    whole, links = max(root.chars, 1), root.link_chars
    for node in nodes:
        if node.chars and not node.skipped:
            tags, linked = max(node.tags, 1), node.link_chars
            ratio = node.chars / max(linked, 1) * tags / max(node.link_tags, 1)
            base = math.log(node.chars / max(node.chars - linked, 1) * linked + links / whole * node.chars + math.e)
            node.density = node.chars / tags * math.log(max(ratio, 1.0)) / math.log(max(base, 1.1))
            if node.parent:
                node.parent.total += node.density


def main_nodes(root: Node, nodes: list[Node]) -> list[Node | str | None]:
    """The parts with the main text, in page order.

    The element whose children have the largest sum of densities is the text's core. The least density on the path
    from it to the body is the threshold: of each element on the path, further children are main text too, unless they consist
    mostly of links and are less dense. None stands where a block ends.
    """
    best = max((n for n in nodes if not n.skipped), key=lambda n: n.total)
    while best.parent and best.name in INLINE | {"p"}:
        best = best.parent
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    return _dense(path, min(n.density for n in path))


def _dense(path: list[Node], threshold: float) -> list[Node | str | None]:
    kept = [path[0]]
    for inner, outer in zip(path, path[1:]):
        at = next(i for i, c in enumerate(outer.children) if c is inner)
        kept = _beside(outer.children[:at], threshold) + kept + _beside(outer.children[at + 1 :], threshold)
    return kept


def _beside(children: list[Node | str], threshold: float) -> list[Node | str | None]:
    """Main text among elements and bare text; bare text and the inline elements in it are judged together."""
    kept = []
    for inline, run in groupby(children, lambda c: isinstance(c, str) or c.name in INLINE):
        run = list(run)
        if inline:
            linked = sum(c.link_chars for c in run if isinstance(c, Node))
            chars = sum(len(SPACE.sub("", c)) if isinstance(c, str) else c.chars for c in run)
            kept += [None, *run, None] if 2 * linked <= chars else []
        else:
            kept += [c for c in run if not (c.skipped or c.hinted) and (2 * c.link_chars <= c.chars or c.density >= threshold or re.fullmatch("h[1-6]|p", c.name))]
    return kept


def text_blocks(tops: list[Node | str | None]) -> list[str]:
    """The text of each block with single spaces; a block ends where a block element starts or ends."""
    blocks, run = [], []

    def end() -> None:
        text = SPACE.sub(" ", html.unescape("".join(run))).strip(" ")
        run.clear()
        if text:
            blocks.append(text)

    todo = tops[::-1]
    while todo:
        item = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            run.append(item)
        elif item.name == "br":
            run.append(" ")
        elif not item.skipped:
            if item.name not in INLINE:
                end()
                todo.append(None)
            todo += reversed(item.children)
    end()
    return blocks


def main_text(page: str | None) -> str:
    if not page:
        return ""
    root, nodes = parse(page)
    count(nodes)
    follow_hints(root, nodes)
    count(nodes)
    weigh(root, nodes)
    return "\n\n".join(text_blocks(main_nodes(root, nodes)))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Each row of `pages` as the struct `page`, with the `text` of its article.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and code are left out. The rest is kept whole,
    in page order. White space inside a block becomes one space, and an empty line stands between blocks. Null and empty pages give an empty text.
    """
    at = pages.columns.index(html_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = pa.StructArray.from_arrays(part.columns, names=[str(i) for i in range(part.num_columns)])
                texts = pa.array([main_text(page.as_py()) for page in part.column(at)], pa.string())
                yield pa.RecordBatch.from_arrays([rows, texts], names=["page", "text"])

    return pages.mapInArrow(extract, f"page {pages.schema.simpleString()}, text string")
