"""The main text of web pages, told from boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import per_row

#: Elements whose whole content is never text of the page.
SKIPPED = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "canvas", "math", "textarea", "select", "button", "datalist"}
#: Elements whose content is raw: no markup in it counts but their own end tag.
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
#: Elements without content.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a block; any other begins and ends one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold no part of an article.
BOILERPLATE = {"nav", "footer", "aside", "menu", "dialog"}
#: Elements that hold boilerplate on most pages, and on some the whole page.
WRAPPERS = {"form", "fieldset"}
#: Words in class, id or role that name what surrounds an article.
_BOILERPLATE_NAME = re.compile(r"(?:^|[\s_-])(ads?|adverts?|advertisement|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|nav|navbar|navigation|newsletter|outbrain|pagination|popup|promos?|related|replies|responses|sharing|signup|social|sponsor(?:ed)?|subscribe|taboola)(?:$|[\s_-])", re.IGNORECASE)
#: Names that do so unless the element holds most of the page's prose.
_WRAPPER_NAME = re.compile(r"(?:^|[\s_-])sidebar(?:$|[\s_-])|(?<!\S)(?:alert|banner|login|menu|modal|notices?|promotion|search|share|skip|tags|toolbar)(?!\S)", re.IGNORECASE)
#: Words that say less as part of a name: share-price, menu-content, elementor-widget.
_DOUBTFUL_NAME = re.compile(r"(?:^|[\s_-])(alert|banner|login|menu|modal|notices?|promotion|search|share|skip|tags|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
_DOUBTFUL_OR_WRAPPER = re.compile(f"{_WRAPPER_NAME.pattern}|{_DOUBTFUL_NAME.pattern}", re.IGNORECASE)
#: What it costs to call text content that lies in boilerplate, or in an element with a doubtful name.
SURE, DOUBTFUL = 30, 6
#: Names that tell how a page is laid out or filed, not what an element is: has-sidebar, no-ads, category-social.
_LAYOUT_NAME = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]+\S+|(?<!\S)(?:category|tag)-\S+", re.IGNORECASE)
#: Words in class, id or role that name an article.
_CONTENT_NAME = re.compile(r"(?:^|[\s_-])(article|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|[^<]+|<""", re.DOTALL)
_SPACE = re.compile(r"\s+")
_SENTENCE_MARK = re.compile(r"[.!?:;,…。！？]")

#: Price of parting two neighbours, and what more it costs within one parent element.
NEIGHBOURS, SIBLINGS = 2, 4


@dataclass
class Block:
    """A run of text between block elements."""

    text: str
    linked: int
    parent: int
    heading: bool
    inside: int
    outside: int  # the price of calling it content, by what it lies in
    wrapper: int

    def costs(self, has_article: bool) -> tuple[int, int]:
        """What it costs to call the block boilerplate, and what to call it content."""
        content, boilerplate = 1 + 12 * self.inside, self.outside
        if self.heading:
            content += 2
        content += min(6, len(self.text) // 40)
        if _SENTENCE_MARK.search(self.text):
            content += 2
        if 2 * self.linked > len(self.text):
            boilerplate += 8
        if has_article and not self.inside:
            boilerplate += 12
        return content, boilerplate


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order, without scripts, styles, comments and controls."""
    blocks: list[Block] = []
    stack = [("", 0, 0, 0, 0, 0)]  # element, its number, how many content elements, boilerplate elements and boilerplate names it lies in, and its wrapper
    wrappers = [(0, 0)]  # for each wrapper, the one around it, and the price of text in it
    opened: Counter[str] = Counter()
    article = False  # whether one has begun outside boilerplate
    parts: list[str] = []
    linked = elements = links = 0

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            parent = next(e[1] for e in reversed(stack) if e[0] not in INLINE and e[0] not in _PARAGRAPHS or not e[0])
            _, _, inside, outside, named, wrapper = stack[-1]
            blocks.append(Block(text, linked, parent, any(e[0] in _HEADINGS for e in stack[-3:]), min(inside, 1), SURE * min(outside + named, 1), wrapper))
        parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        opened.subtract(e[0] for e in stack[depth:])
        del stack[depth:]

    at = 0
    while found := _TOKEN.match(html, at):
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            if found[0][0] != "<" or found[0] == "<":
                parts.append(found[0])
                linked += len(found[0]) if links else 0
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if closing:
            if opened[name] > 0:
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name or name in INLINE and stack[i][0] not in INLINE)
                if stack[depth][0] == name:
                    leave(depth)
            links = opened["a"] > 0
            continue
        if name in SKIPPED and not attributes.endswith("/"):
            at = _end_of(html, name, at)
            continue
        if name in _VOID or attributes.endswith("/"):
            continue
        if name not in INLINE:  # a new block ends open paragraphs and what they hold
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
            if stack[depth][0] in _PARAGRAPHS and (name in _PARAGRAPHS or stack[depth][0] in ("p", *_HEADINGS)):
                leave(depth)
            else:
                leave(depth + 1)
            links = False
        names = " ".join(n.strip("\"'") for n in _NAMES.findall(attributes)) if "=" in attributes else ""
        _, _, inside, outside, named, wrapper = stack[-1]
        page_header = name == "header" and not inside
        outside += name in BOILERPLATE or page_header
        if name in ("article", "main") and not outside:
            if named and (name == "main" or not article):  # what holds the page's article is no boilerplate, whatever its name
                stack = [(*element[:4], 0, 0) for element in stack]
                named = wrapper = 0
            article |= name == "article" and not named
        elif names and name not in ("html", "body", "article", "main"):
            names = _LAYOUT_NAME.sub("", names)
            named += bool(_BOILERPLATE_NAME.search(names))
        if name in WRAPPERS or names and name not in ("html", "body", "article", "main") and _DOUBTFUL_OR_WRAPPER.search(names):
            wrappers.append((wrapper, SURE if name in WRAPPERS or _WRAPPER_NAME.search(names) else DOUBTFUL))
            wrapper = len(wrappers) - 1
        inside += name in ("article", "main") or bool(names and name not in ("html", "body") and _CONTENT_NAME.search(names))
        elements += 1
        stack.append((name, elements, inside, outside, named, wrapper))
        opened[name] += 1
        links = links or name == "a"
    end_block()
    _judge_wrappers(blocks, wrappers)
    return blocks


def _judge_wrappers(blocks: list[Block], wrappers: list[tuple[int, int]]) -> None:
    """Price the text in wrappers, but for those that hold most of the prose outside of boilerplate."""
    prose = [0] * len(wrappers)
    for block in blocks:
        if not block.outside and 2 * block.linked <= len(block.text) and len(block.text) >= 40 and _SENTENCE_MARK.search(block.text):
            prose[block.wrapper] += len(block.text)
    for number in range(len(wrappers) - 1, 0, -1):
        prose[wrappers[number][0]] += prose[number]
    prices = [0] * len(wrappers)
    for number, (around, price) in enumerate(wrappers[1:], 1):
        prices[number] = max(prices[around], price if 2 * prose[number] <= prose[0] or not prose[0] else 0)
    for block in blocks:
        block.outside = max(block.outside, prices[block.wrapper])


_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_PARAGRAPHS = ("p", "li", "dt", "dd", "tr", "td", "th", "option", *_HEADINGS)


def _end_of(html: str, name: str, at: int) -> int:
    """Where an element ends that begins before ``at``; the head also ends where the body begins."""
    if name == "head":
        end = re.compile(r"</head\s*>|(?=<body\b)", re.IGNORECASE)
        while found := re.compile(r"<(script|style|title)\b[^>]*>|</head\s*>|(?=<body\b)", re.IGNORECASE).search(html, at):
            if not found[1]:
                return found.end()
            at = _end_of(html, found[1].lower(), found.end())
        return at if end.search(html, at) else len(html)
    depth = 1
    for tag in re.compile(rf"<(/?){name}\b[^>]*>", re.IGNORECASE).finditer(html, at):
        depth += -1 if tag[1] else name not in _RAW
        if not depth:
            return tag.end()
    return len(html)


def minimum_cut(costs: list[tuple[int, int]], edges: dict[tuple[int, int], int]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    A node's costs are what it pays on the sink's and on the source's side;
    an edge is paid for when its ends lie on different sides. The flow is
    raised along shortest paths, level by level, until none is left.
    """
    n = len(costs)
    excess = [a - b for a, b in costs]  # the flow through a node itself needs no search
    residual: list[dict[int, int]] = [{} for _ in range(n)]
    for (a, b), price in edges.items():
        residual[a][b] = residual[a].get(b, 0) + price
        residual[b][a] = residual[b].get(a, 0) + price
    while True:
        level = [0 if e > 0 else -1 for e in excess]
        queue = deque(i for i in range(n) if excess[i] > 0)
        reached = False
        while queue:
            a = queue.popleft()
            for b, room in residual[a].items():
                if room and level[b] < 0:
                    level[b] = level[a] + 1
                    reached |= excess[b] < 0
                    queue.append(b)
        if not reached:
            return [lv >= 0 for lv in level]
        ways = [iter(list(r)) for r in residual]
        for source in range(n):
            path = [source]
            while path and excess[source] > 0 and level[source] == 0:
                a = path[-1]
                if excess[a] < 0:
                    flow = min(excess[source], -excess[a], *(residual[x][y] for x, y in zip(path, path[1:], strict=False)))
                    for x, y in zip(path, path[1:], strict=False):
                        residual[x][y] -= flow
                        residual[y][x] += flow
                    excess[source] -= flow
                    excess[a] += flow
                    path, ways[source] = [source], iter(list(residual[source]))
                    continue
                for b in ways[a]:
                    if residual[a][b] and level[b] == level[a] + 1:
                        path.append(b)
                        break
                else:
                    level[a] = -1 if len(path) > 1 else 0
                    path.pop()
                    if path:
                        ways[path[-1]] = iter(list(residual[path[-1]]))


def main_text(html: str | None) -> str:
    """The content blocks of a page, with an empty line between them.

    Each block prefers one of two labels, content or boilerplate, by the
    elements it lies in and their names, its length, its punctuation and its
    links. A form or a sidebar that holds most of the page's prose is its frame,
    not boilerplate. Neighbours
    in the page, and more so in one parent element, prefer the same label. The
    cheapest labelling is a minimum cut.
    """
    blocks = blocks_of(html or "")
    edges: dict[tuple[int, int], int] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEIGHBOURS
        if block.parent in last:
            pair = last[block.parent], i
            edges[pair] = edges.get(pair, 0) + SIBLINGS
        last[block.parent] = i
    has_article = any(block.inside for block in blocks)
    content = minimum_cut([block.costs(has_article) for block in blocks], edges)
    return "\n\n".join(block.text for block, kept in zip(blocks, content, strict=True) if kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: its id and ``text``, the main text, empty if there is none.

    A null page counts as empty. Pages that break off or leave elements open are
    read as far as they go. Repeated rows stay repeated; other columns are ignored.
    """
    return per_row(pages.select(F.col(id_col), F.col(html_col)), lambda: lambda html: (main_text(html),), "text string")
