"""Main text of web pages by a minimum cut between content and boilerplate.

A page is split into text blocks.  A classifier gives each block a cost for
being called content and one for being called boilerplate; these become the
capacities of its edges to two terminals.  Blocks that follow one another, or
that are children of the same element, are tied by smoothness edges.  The
minimum cut, found by maximum flow, labels all blocks at the least total cost.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import common
from ledgerline.sources.catalog import table

# Elements whose text is never shown as text.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video textarea select".split())
# Elements that hold raw text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
# Elements inside a line of text; every other element begins and ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
                   "small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = frozenset("nav aside footer button dialog menu".split())
CONTENT = frozenset("article main".split())
# An end tag that browsers add when one of these begins.
CLOSES_PARAGRAPH = frozenset("address article aside blockquote center details dialog div dl fieldset figure footer form "
                             "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
# Names in a class, id or role that tell what an element is for.  All parts of a name must fit: `has-sidebar` or
# `search-results` say nothing of the kind.
_OTHERS = r"comments?|commentlist|respond|disqus\w*|related|recommend\w*"
_PURPOSE = (rf"(?:{_OTHERS}|ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menus?|breadcrumbs?|side-?bar"
            r"|footer|header|masthead|cookies?|consent|notices?|alert|popup|modal|newsletter|subscri\w*|signup|login|share"
            r"|sharing|social|widgets?|pagination|pager|copyright|legal|contentinfo|complementary|search)")
_PART = (r"(?:site|page|main|top|bottom|left|right|primary|secondary|global|list|links?|items?|icons?|buttons?|box|bar|area"
         r"|block|section|container|wrapper|inner|slot|unit|form|posts?|articles?|stories|text|\d+)")
BOILERPLATE_NAME = re.compile(rf"(?<!\S)(?:{_PART}[_-]+)*{_PURPOSE}(?:[_-]+(?:{_PURPOSE}|{_PART}))*(?!\S)", re.I)
# Places for other articles than the page's own.
OTHERS_NAME = re.compile(rf"(?<!\S)(?:{_PART}[_-]+)*(?:{_OTHERS})(?:[_-]+(?:{_PURPOSE}|{_PART}|body))*(?!\S)", re.I)
MARKUP = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
# The rest of a tag, in which quoted values may hold a `>`.
ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Costs of a block: those of known places outweigh all smoothness, the rest can be outvoted by neighbours.
PLACE = 20.0
# What a telling name or a form around a block adds to the cost of calling it content.  Around an article such a name may
# be that of a layout; within one it is as good as a known place.
NAMED = 3.0
# As in browsers, elements nested deeper are taken for part of the one around them.
DEEPEST = 512
ADJACENT = 0.6
SAME_PARENT = 0.9


@dataclass
class Block:
    text: str
    parent: int
    place: int  # 1 within content, -1 within boilerplate, 0 unknown
    linked: float  # share of the characters that are inside links
    heading: bool
    named: tuple[int, ...] = ()  # elements around it that are forms or have a name for boilerplate
    within: bool = False  # one of these is within an article


def _names(attributes: str) -> str:
    return " ".join("".join(m) for m in NAMES.findall(attributes)) if "=" in attributes else ""


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with white space made single and character references decoded."""
    out: list[Block] = []
    # Of each open element: name, number, place, hidden, named elements around it, whether it is for other articles,
    # whether one of the named elements is within an article.
    stack: list[tuple[str, int, int, bool, tuple[int, ...], bool, bool]] = [("", 0, 0, False, (), False, False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, links, number, position = 0, 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            holder = next(e for e in reversed(stack) if e[0] not in INLINE)
            out.append(Block(text, holder[1], stack[-1][2], linked / max(len(text), 1),
                             holder[0] in ("h1", "h2", "h3", "h4", "h5", "h6"), stack[-1][4], stack[-1][6]))
        parts.clear()
        linked = 0

    def close(at: int) -> None:
        nonlocal links
        links -= sum(e[0] == "a" for e in stack[at:])
        opened.subtract(e[0] for e in stack[at:])
        del stack[at:]

    while position < len(page):
        tag = MARKUP.search(page, position)
        end = 0
        if tag:
            whole = ATTRIBUTES.match(page, tag.end()) if tag[2] else None
            end = whole.end() if whole else page.find("-->" if tag[0] == "<!--" else ">", tag.end()) + 1
            if tag[0] == "<!--":
                end = end + 2 if end else len(page)
        # A tag that never ends is text, and so is all that follows.
        text = page[position:tag.start() if end else len(page)]
        if text and not stack[-1][3]:
            parts.append(text)
            linked += len(text) * (links > 0)
        if not end:
            break
        position = end
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            at = next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name) if opened[name] else 0
            if name not in INLINE:
                flush()
            if at and (name not in INLINE or all(e[0] in INLINE for e in stack[at:])):
                close(at)
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            flush()
            enders = SIBLINGS.get(name) or (("p",) if name in CLOSES_PARAGRAPH else ())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in enders:
                    close(i)
                    break
                if stack[i][0] not in INLINE and stack[i][0] != "p":
                    break
        if name in VOID:
            continue
        number += 1
        place, named, others, within = stack[-1][2], *stack[-1][4:]
        names = _names(page[tag.end():end - 1])
        if name in BOILERPLATE or name == "header" and place == 0:
            place = -1
        elif place >= 0 and name not in ("html", "body"):
            others = name != "main" and (others or bool(OTHERS_NAME.search(names)))
            if name in CONTENT and not others:
                place, named, within = 1, (), False
            elif place and "header" in names.lower():
                pass  # an article's own header holds its title
            elif name == "form" or BOILERPLATE_NAME.search(names):
                place, named, within = 0, (*named, number), within or place == 1
        if name in RAW:
            ended = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, position)
            position = ended.end() if ended else len(page)
            continue
        if len(stack) > DEEPEST:
            continue
        stack.append((name, number, place, stack[-1][3] or name in HIDDEN, named, others, within))
        opened[name] += 1
        links += name == "a"
    flush()
    return out


def wrappers(found: list[Block]) -> set[int]:
    """Named elements that hold most of a page without a known place of content: their names tell nothing."""
    if any(b.place > 0 for b in found):
        return set()
    held: Counter[int] = Counter()
    for block in found:
        if block.place == 0:
            held.update(dict.fromkeys(block.named, len(block.text)))
    half = sum(len(b.text) for b in found if b.place == 0) / 2
    return {element for element, size in held.items() if size > half}


def costs(block: Block, ignored: set[int] = frozenset()) -> tuple[float, float]:
    """What it costs to call the block boilerplate and to call it content; names of `ignored` elements do not count."""
    if block.place:
        return (PLACE, 0.0) if block.place > 0 else (0.0, PLACE)
    words = block.text.count(" ") + 1
    evidence = (-0.8 + 0.9 * math.log1p(words) / 2 + 0.8 * (block.text[-1] in ".!?:;\"'”»") + 0.5 * block.heading
                - 3.0 * block.linked - 2.0 * ("©" in block.text))
    named = any(element not in ignored for element in block.named) * (PLACE if block.within else NAMED)
    return math.log1p(math.exp(evidence)), math.log1p(math.exp(-evidence)) + named


def minimum_cut(terminals: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    terminals has each node's capacity from the source and to the sink, edges
    have one capacity for both directions.  In each round, flow is sent along
    all shortest paths at once, so that long pages take few rounds.
    """
    n = len(terminals)
    source, sink = n, n + 1
    heads: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def join(a: int, b: int, there: float, back: float) -> None:
        heads[a].append(len(to))
        heads[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, (content, boilerplate) in enumerate(terminals):
        through = min(content, boilerplate)  # flows straight from source to sink
        if content > through:
            join(source, i, content - through, 0.0)
        elif boilerplate > through:
            join(i, sink, boilerplate - through, 0.0)
    for a, b, capacity in edges:
        join(a, b, capacity, capacity)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for e in heads[a]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        tried = [0] * (n + 2)  # edges of each node that lead nowhere in this round
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                full = len(path)
                for i, e in enumerate(path):
                    room[e] -= flow
                    room[e ^ 1] += flow
                    if room[e] <= 1e-9:
                        full = min(full, i)
                at = to[path[full] ^ 1]
                del path[full:]
                continue
            while tried[at] < len(heads[at]):
                e = heads[at][tried[at]]
                if room[e] > 1e-9 and level.get(to[e]) == level[at] + 1:
                    path.append(e)
                    at = to[e]
                    break
                tried[at] += 1
            else:
                if at == source:
                    break
                at = to[path.pop() ^ 1]
                tried[at] += 1


def main_text(page: str) -> str:
    """The page's content blocks, joined by empty lines."""
    found = blocks(page)
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    ignored = wrappers(found)
    content = minimum_cut([costs(b, ignored) for b in found], edges)
    return "\n\n".join(b.text for b, keep in zip(found, content) if keep)


def extract_text(pages: DataFrame, id_column: str = "page_id", source: str = "html") -> DataFrame:
    """(id, text) for every row; null, empty and pure boilerplate pages have the empty text."""

    def run(batch: pa.RecordBatch) -> dict:
        return {"id": batch.column(0), "text": pa.array([main_text(x) for x in batch.column(1).to_pylist()], pa.string())}

    kind = pages.schema[id_column].dataType.simpleString()
    return common.map_batches(pages.select(F.col(id_column).alias("id"), F.coalesce(source, F.lit(""))), run,
                              f"id {kind}, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, with its url and length."""
    pages = table(spark, base_dir, "pages")
    both = F.struct("page_id", "url")
    return (extract_text(pages.select(both.alias("page"), "html"), "page")
            .select("id.page_id", "id.url", "text", F.char_length("text").cast("long").alias("n_chars")))
