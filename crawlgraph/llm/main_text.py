"""Main text of web pages by scoring the element tree.

Every paragraph passes points for its length and commas to the elements around
it, the nearest getting most. An element's points are discounted by the share
of its text that lies in links. The element with the most points leads to the
article or main element around it. On a page with neither, everything that is
not mostly links is kept, however short. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are taken out first, by element, role and class name. A class name that
only contains such a word, like ``share-price``, is a hint: its element goes if most
of its text lies in links or if it holds no sentence.

Defined results: a null or empty page gives an empty text; markup that never
ends is read to the end of the page; repeated rows give repeated results.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlgraph.llm.corpus import map_arrow, read_table, slices

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|"""
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?|["'])*+)>?""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe xmp noembed noframes".split())
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre
    section summary table tbody tfoot thead tr ul""".split())
CELLS = frozenset(("td", "th"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: An opening tag ends the elements named first, unless one named second lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
PARAGRAPH_SCOPE = frozenset("table td th caption button object".split())

FURNITURE = frozenset("""nav footer aside header form button select dialog menu template svg math canvas object
    audio video head datalist""".split())
ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu menubar toolbar".split())
#: Words of class names and ids that mark page furniture.
FURNITURE_NAMES = frozenset("""ad ads advert advertisement advertising adsense banner sponsor sponsored promo promotion
    sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead cookie cookies consent gdpr notice
    alert popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended
    widget pagination pager toolbar copyright disclaimer""".split())
#: Words that say where or in what form furniture stands, as in ``sidebar-left``.
PLACE_NAMES = frozenset("""site page main global top bottom left right primary secondary inner outer wrapper wrap container
    content box block bar area section list item items link links button buttons icon icons post posts article articles stories
    form text unit slot header footer""".split())
#: Words of names that tell what an element has or lacks, not what it is, as in ``has-sidebar``.
STATE_NAMES = frozenset("has have with no not without open closed enabled disabled".split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus respond reply replies".split())


_SENTENCE_END = re.compile(r"[.!?\u2026\u3002\uff01\uff1f\u061f\u0964]")

#: Deeper elements become siblings of the one at this depth, as in browsers.
MAX_DEPTH = 512


class _Element:
    __slots__ = ("tag", "parent", "depth", "items", "furniture", "hinted", "wraps", "chars", "linked", "points")

    def __init__(self, tag: str, parent: _Element | None, furniture: int = 0, hinted: bool = False):
        self.tag, self.parent, self.furniture, self.hinted = tag, parent, furniture, hinted
        self.depth = parent.depth + 1 if parent else 0
        self.items: list = []         # texts and elements in page order
        self.wraps = False            # an article or main element lies inside
        self.chars = self.linked = 0  # characters of the whole element, and those in links
        self.points = 0.0

    @property
    def dropped(self) -> bool:
        return self.furniture == 2 or self.furniture == 1 and not self.wraps


def _furniture(tag: str, attributes: str) -> tuple[int, bool]:
    """0: content. 1: furniture, unless it is wrapped around an article. 2: always furniture. And whether a name hints at 1."""
    comments = named = hinted = hidden = False
    role = ""
    for name, a, b, c in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), a or b or c
        if name in ("class", "id"):
            for word in value.split():
                parts = {x.lower() for x in _NAME_PART.findall(word)}
                if not parts & STATE_NAMES:
                    comments |= bool(parts & COMMENT_NAMES)
                    found = bool(parts & FURNITURE_NAMES)
                    named |= found and parts <= FURNITURE_NAMES | PLACE_NAMES
                    hinted |= found
        elif name == "role":
            role = value.strip().lower()
        elif name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            hidden = True
        elif name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            hidden = True
    if tag == "main" or role == "main":
        return 0, False
    if hidden or comments:
        return 2, False
    if tag == "article" or tag in HEADINGS:
        return 0, False
    sure = tag in FURNITURE or role in ROLES or named
    return int(sure), hinted and not sure


def _end(here: _Element, tags: set[str], scope: set[str] | frozenset[str]) -> _Element:
    """Where the next element goes after closing the nearest open one of ``tags``."""
    node = here
    while node.parent and node.tag not in scope:
        if node.tag in tags:
            return node.parent
        node = node.parent
    return here


def _parse(page: str) -> _Element:
    """The element tree; unclosed and misnested elements are closed as browsers would."""
    root = here = _Element("html", None)
    at, length, hints = 0, len(page), False
    while at < length:
        found = _TOKEN.search(page, at)
        text = page[at:found.start() if found else length]
        if text:
            here.items.append(html.unescape(text) if "&" in text else text)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if found[1]:
            node, block = here, tag in BLOCK or tag in CELLS
            while node.parent and node.tag != tag and (block or node.tag not in BLOCK):
                node = node.parent
            if node.parent and node.tag == tag:
                here = node.parent
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else length
            continue
        if tag in BLOCK:
            here = _end(here, {"p"}, PARAGRAPH_SCOPE)
        if tag in ENDS:
            here = _end(here, *ENDS[tag])
        hints = hints or "class" in found[3] or "id" in found[3]
        node = _Element(tag, here, *_furniture(tag, found[3]))
        here.items.append(node)
        if tag in ("article", "main") and not node.furniture:
            around = [here]
            while around[-1].parent:
                around.append(around[-1].parent)
            if all(above.furniture < 2 for above in around):
                for above in around:
                    above.wraps = True
        if tag not in VOID and node.depth < MAX_DEPTH:
            here = node
    if hints:
        _settle_hints(root)
    if not root.wraps:
        _spare_wrappers(root)
    return root


def _all_elements(root: _Element) -> list[_Element]:
    """Every element, each after its parent."""
    order = [root]
    for node in order:
        order.extend(x for x in node.items if not isinstance(x, str))
    return order


def _settle_hints(root: _Element) -> None:
    """Elements whose names hint at furniture are such if they hold mostly links, or no sentence."""
    order, links, sums = _all_elements(root), set(), {}
    for node in order:
        if node.tag == "a" or id(node.parent) in links:
            links.add(id(node))
        text = "".join(x for x in node.items if isinstance(x, str)).strip()
        linked = id(node) in links
        sums[id(node)] = [len(text), len(text) if linked else 0, not linked and _SENTENCE_END.search(text) is not None]
    for node in reversed(order[1:]):
        own, above = sums[id(node)], sums[id(node.parent)]
        if node.hinted and not node.wraps and (2 * own[1] > own[0] or not own[2]):
            node.furniture = 1
        above[:] = above[0] + own[0], above[1] + own[1], above[2] or own[2]


def _spare_wrappers(root: _Element) -> None:
    """On a page without an article, a form or a named box around most paragraphs is no furniture."""
    order = _all_elements(root)
    size = {id(node): sum(len(x.strip()) for x in node.items if isinstance(x, str)) for node in order}
    paragraphs = any(node.tag == "p" and not node.furniture for node in order)
    text = {id(node): size[id(node)] if node.tag == "p" and not node.furniture or not paragraphs and node.tag != "a" else 0 for node in order}
    for node in reversed(order[1:]):
        text[id(node.parent)] += text[id(node)] if node.furniture < 2 else 0
    for node in order:
        if node.furniture == 1 and node.tag in ("form", "div", "section") and 2 * text[id(node)] > text[id(root)]:
            node.furniture = 0


def _walk(root: _Element, keep_headings: bool = False):
    """``(element, is_start, text)`` of everything but furniture, in page order.

    With ``keep_headings``, a header inside an article still gives its headings.
    """
    stack = [(root, iter(root.items), False)]
    yield root, True, None
    while stack:
        node, items, headings = stack[-1]
        for item in items:
            if isinstance(item, str):
                if not headings:
                    yield node, False, item
            elif item.dropped and not (keep_headings and item.tag == "header"):
                continue
            else:
                below = (headings or item.dropped) and item.tag not in HEADINGS
                yield item, True, None
                stack.append((item, iter(item.items), below))
                break
        else:
            stack.pop()
            yield node, False, None


def _score(root: _Element) -> list[_Element]:
    """Pass each paragraph's points upwards; return the elements that got any."""
    scored: dict[int, _Element] = {}
    own: dict[int, list] = {}          # paragraph -> [characters, commas]
    link = 0
    for node, start, text in _walk(root):
        if text is None:
            link += (1 if start else -1) if node.tag == "a" else 0
            if not start:
                if node.parent:
                    node.parent.chars += node.chars
                    node.parent.linked += node.linked
                chars, commas = own.pop(id(node), (0, 0))
                if chars and node.tag not in HEADINGS:
                    points, above, share = 1 + commas + chars / 100, node.parent or node, 1.0
                    while above and share > 0.1:
                        above.points += points * share
                        scored[id(above)] = above
                        above, share = above.parent, share / 2
            continue
        chars = len(text.strip())
        if not chars:
            continue
        node.chars += chars
        node.linked += chars if link else 0
        while node.parent and node.tag not in BLOCK and node.tag not in CELLS:
            node = node.parent
        sums = own.setdefault(id(node), [0, 0])
        sums[0] += 0 if link else chars
        sums[1] += 0 if link else text.count(",") + text.count("\uff0c") + text.count("\u3001")
    return list(scored.values())


def _density(node: _Element) -> float:
    return node.linked / node.chars if node.chars else 0.0


def _kept(root: _Element) -> list[_Element | str]:
    """The best container and the parts of the page that belong to it, in page order."""
    scored = _score(root)
    if not scored:
        return [root]
    value = lambda node: node.points * (1 - _density(node))
    best = max(scored, key=value)
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    # The article, or else the main element, that holds the best container.
    whole = next((node for tag in ("article", "main") for node in around if node.tag == tag), None)
    least = max(1.0, 0.2 * value(whole)) if whole else 0.0
    also = lambda item: bool(item.points) and value(item) >= least
    if whole and (whole.tag == "main" or all(node.tag != "main" for node in around)):
        return [item for item in whole.parent.items if item is whole or not isinstance(item, str) and not item.dropped
                and item.tag == whole.tag and also(item)]
    # What stands around it belongs to it, up to a main element: a headline or lead before the article, for one.
    around = around[around.index(whole or best):]
    kept: list[_Element | str] = [around[0]]
    for inner, outer in zip(around, around[1:]):
        if inner.tag == "main":
            break
        at = next(i for i, item in enumerate(outer.items) if item is inner)
        before, after = ([item for item in items if isinstance(item, str) or not item.dropped and (
            also(item) if whole and item.tag == "article" else _density(item) < 0.3)] for items in (outer.items[:at], outer.items[at + 1:]))
        kept = [*before, *kept, *after]
    return kept


def main_text(page: str | None) -> str:
    """The article of one page: white space inside a block becomes one space, blocks are joined by line breaks."""
    if not page:
        return ""
    blocks, run = [], []
    for top in _kept(_parse(page)):
        if isinstance(top, str):
            run.append(top)
            continue
        for node, _, text in _walk(top, keep_headings=top.tag == "article"):
            if text is not None:
                run.append(text)
            elif node.tag in BLOCK:
                blocks.append("".join(run))
                run = []
            elif node.tag == "br" or node.tag in CELLS:
                run.append(" ")
    blocks.append("".join(run))
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def extract_main_text(pages: DataFrame, html_column: str = "html", keys: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keys`` and the main ``text`` of every page, with its number of code points as ``n_chars``."""
    rows = pages.select(*keys, F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("_html"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def extract(batches):
        for batch in slices(batches, "_html"):
            texts = [main_text(page) for page in batch.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*keys, "text", "n_chars"])

    return map_arrow(rows, extract, f"{fields}, text string, n_chars long")


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages"))
