"""Extracts the main text of web pages with wrappers learnt per host.

A page is a tree of block elements with text slots.  The pages of a host are
aligned one after the other into a wrapper, a regular expression without
alternatives over such trees: what only some pages have becomes optional,
neighbours of one kind become a repeated group, and texts that differ between
pages become slots.  The wrapper says where the host's articles stand: in its
``article`` or ``main`` element, or else in the smallest element that holds all
text which differs from page to page.

Menus, page headers and footers, sidebars, notices, adverts, forms and reader
comments are told by their element or the words of their class, id or role.
Such words do not count on an element that holds most of a host's differing text
with its headline or all its prose, as in ``<body class="has-sidebar">``.  Of the
rest of the article, every block is kept: character references are decoded,
white space becomes one space, and blocks are joined by an empty line.

Null, empty and text-free pages give the empty text.  Pages without a host in
their url are aligned together.  Rows are independent but for the wrapper, so
repeated rows give repeated results.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from difflib import SequenceMatcher
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import TEXT, by_size
from moodline.session import ship_package, stored

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr br label input meta link base source".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                           "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: An element that a new one of these kinds ends, unless one of the last kinds lies between.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select"})}
NO_TEXT = frozenset("head title script style noscript template iframe object svg math canvas audio video textarea".split())
ASIDE = frozenset("nav aside footer form dialog menu button select fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer cookie cookies consent gdpr notice notices alert disclaimer popup modal "
    "overlay comment comments disqus respond replies share sharing social related recommended newsletter subscribe subscription signup login "
    "search widget toolbar pagination pager skip contentinfo complementary masthead copyright".split())
HEADER_WORDS = frozenset({"header", "topbar"})
#: Elements that often stand around a whole article, whatever their names.
AROUND = frozenset("html body main article form fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _label(tag: str, attrs: Sequence[tuple[str, str | None]]) -> str:
    """An element's tag and names; ids and names with digits, which differ from page to page, only if they have words that matter."""
    names = []
    for key, value in attrs:
        if value and (key in ("class", "role") or key == "id" and tag not in HEADINGS):  # ids of headings repeat their text
            for name in value.split():
                plain = re.sub(r"\d+", "", name)
                if plain == name and key != "id" or _words(name) & (ASIDE_WORDS | HEADER_WORDS):
                    names.append(plain)
    return " ".join([tag, *names])


def _words(names: str) -> set[str]:
    return set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))


class _Page(HTMLParser):
    """Collects the blocks of a page: the labels of the elements around each, and its text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.blocks: list[tuple[tuple[str, ...], str]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text and not any(tag in NO_TEXT for tag, _ in self.open):
            self.blocks.append((tuple(label for _, label in self.open), text))

    def pop_to(self, place: int) -> None:
        self.end_block()
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag in ("br", "img", "input"):
                self.parts.append(" ")
            return
        self.end_block()
        tags = [t for t, _ in self.open]
        if tag in ENDS_PARAGRAPH and "p" in tags:
            self.pop_to(len(tags) - 1 - tags[::-1].index("p"))
        elif tag in SIBLINGS:
            ended, bounds = SIBLINGS[tag]
            place = next((i for i in range(len(tags) - 1, -1, -1) if tags[i] in bounds), -1) + 1
            first = next((i for i in range(place, len(tags)) if tags[i] in ended), None)
            if first is not None:
                self.pop_to(first)
        elif tag == "body" and "head" in tags:
            self.pop_to(tags.index("head"))
        if tag not in VOID:
            self.open.append((tag, _label(tag, attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        place = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if place is not None:
            self.pop_to(place)
        else:
            self.end_block()

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def blocks_of(html: str) -> list[tuple[tuple[str, ...], str]]:
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    return page.blocks


def _tag(label: str) -> str:
    return label.partition(" ")[0]


def _beside(label: str, in_article: bool) -> bool:
    """Whether an element looks like no part of an article."""
    tag, _, names = label.partition(" ")
    words = _words(names)
    return tag in ASIDE or bool(words & ASIDE_WORDS) or not in_article and (tag == "header" or bool(words & HEADER_WORDS))


def is_aside(path: Sequence[str], around: Collection[tuple[str, ...]] = ()) -> bool:
    """Whether a block with these elements around it is no part of an article; ``around`` are elements that hold articles."""
    in_article = False
    for depth, label in enumerate(path, 1):
        if _beside(label, in_article) and tuple(path[:depth]) not in around:
            return True
        in_article = in_article or _tag(label) in ("article", "main")
    return False


# A wrapper node is [label, optional, repeated, text, mass, prose, children]: ``text`` is a hash of the text that all
# pages have there, None without any and True once texts differ; ``mass`` is the length of the texts seen, and
# ``prose`` that of those which read like sentences.

def _hash(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def _is_prose(tag: str, text: str) -> bool:
    return tag not in HEADINGS and (len(text) >= 80 or text.endswith((".", "!", "?", "\u2026", "\u3002")))


def page_tree(blocks: Sequence[tuple[tuple[str, ...], str]]) -> list:
    """The wrapper of a single page."""
    root = ["", False, False, None, 0, 0, []]
    stack: list[tuple[tuple[str, ...], list]] = [((), root)]
    for path, text in blocks:
        while stack[-1][0] != path[:len(stack[-1][0])]:
            stack.pop()
        for depth in range(len(stack[-1][0]), len(path)):
            node = [path[depth], False, False, None, 0, 0, []]
            stack[-1][1][6].append(node)
            stack.append((path[:depth + 1], node))
        node = stack[-1][1]
        node[3] = _both(node[3], _hash(text))
        node[4] += len(text)
        node[5] += len(text) * _is_prose(_tag(node[0]), text)
    return _fold(root)


def _both(a: str | bool | None, b: str | bool | None) -> str | bool | None:
    """What two texts of one page say together."""
    return b if a is None else a if b is None else True if a is True or b is True else _hash(a + b)


def _either(a: str | bool | None, b: str | bool | None) -> str | bool | None:
    """What the texts of two pages have in common."""
    return b if a is None else a if b is None else a if a == b else True


def _fold(node: list) -> list:
    """Turn neighbours with one label into a repeated group."""
    children: list[list] = []
    for child in map(_fold, node[6]):
        if children and children[-1][0] == child[0]:
            children[-1] = align(children[-1], child, _both)
            children[-1][2] = True
        else:
            children.append(child)
    return [*node[:6], children]


def align(a: list, b: list, join: Callable = _either) -> list:
    """The wrapper of everything that ``a`` or ``b`` describes; both have the same label."""
    children: list[list] = []
    names = [c[0] for c in a[6]], [c[0] for c in b[6]]
    for kind, i, j, k, m in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            children += [align(x, y, join) for x, y in zip(a[6][i:j], b[6][k:m])]
        else:
            children += [[c[0], True, *c[2:]] for c in (*a[6][i:j], *b[6][k:m])]
    joined = [a[0], a[1] or b[1], a[2] or b[2], join(a[3], b[3]), a[4] + b[4], a[5] + b[5], children]
    kept = [c[0] for c in children]
    return _fold(joined) if any(x == y for x, y in zip(kept, kept[1:])) else joined


def _differs(node: list) -> bool:
    return node[3] is True or any(map(_differs, node[6]))


def _is_named_aside(label: str) -> bool:
    """Whether a whole name of an element says that it is no part of an article, as ``comments`` does and ``comments-open`` does not."""
    tag, *names = label.split(" ")
    return tag in ASIDE - AROUND or tag not in AROUND and any(name.lower() in ASIDE_WORDS for name in names)


def _elements_around(wrapper: list, all_text: bool) -> set[tuple[str, ...]]:
    """The elements that look like no part of an article but hold the articles of a wrapper."""

    def search(is_left_out: Callable[[str], bool]) -> tuple[int, set[tuple[str, ...]]]:
        held: dict[tuple[str, ...], tuple[int, int, bool]] = {}
        plain = 0  # prose beside all elements in question

        def weigh(node: list, path: tuple[str, ...], in_article: bool, in_question: bool) -> tuple[int, int, bool]:
            """The text and prose in an element, and whether the page's headline or main part is there."""
            nonlocal plain
            if is_left_out(node[0]):
                return 0, 0, False
            tag, beside = _tag(node[0]), _beside(node[0], in_article)
            in_question = in_question or beside
            mass, prose = node[4:6] if all_text or node[3] is True else (0, 0)
            plain += 0 if in_question else prose
            marked = tag in ("h1", "main", "body")
            for child in node[6]:
                m, p, k = weigh(child, (*path, child[0]), in_article or tag in ("article", "main"), in_question)
                mass, prose, marked = mass + m, prose + p, marked or k
            if beside:
                m, p, k = held.get(path, (0, 0, False))
                held[path] = mass + m, prose + p, marked or k
            return mass, prose, marked

        whole, prose, _ = weigh(wrapper, (), False, False)
        return prose, {path for path, (m, p, marked) in held.items() if 2 * m > whole and (marked or p and 50 * plain <= p)}

    prose, around = search(_is_named_aside)
    all_prose, all_around = search(lambda label: _tag(label) in ASIDE - AROUND)
    return around if 50 * prose > all_prose or not all_prose else all_around


def article_places(wrapper: list) -> tuple[list[list[str]], list[list[str]]]:
    """The elements in which the articles of a wrapper stand, none if it has no text, and those around them that look like none."""
    mass: dict[tuple[str, ...], int] = {}

    def weigh(node: list, path: tuple[str, ...]) -> int:
        if is_aside(path, around):
            return 0
        own = node[4] if node[3] is True or all_text else 0
        mass[path] = mass.get(path, 0) + (total := own + sum(weigh(c, (*path, c[0])) for c in node[6]))
        return total

    all_text = not _differs(wrapper)
    around = _elements_around(wrapper, all_text)
    if not weigh(wrapper, ()) and not all_text:  # what differs stands beside the articles
        mass.clear()
        all_text = True
        weigh(wrapper, ())
    marked = {p: m for p, m in mass.items() if m and p and _tag(p[-1]) in ("article", "main") and not any(_tag(x) == "article" for x in p[:-1])}
    if articles := {p: m for p, m in marked.items() if _tag(p[-1]) == "article"} or marked:
        return [list(p) for p, m in sorted(articles.items()) if 2 * m >= max(articles.values())], sorted(map(list, around))
    whole = mass.get((), 0)
    deepest = max((p for p, m in mass.items() if whole and m == whole), key=len, default=())
    # A single paragraph is not the place of articles, the element around it is.
    while deepest and _tag(deepest[-1]) in HEADINGS | {"p", "li", "blockquote", "pre"}:
        deepest = deepest[:-1]
    return [list(deepest)] if whole else [], sorted(map(list, around))


def main_text(blocks: Sequence[tuple[tuple[str, ...], str]], places: Sequence[Sequence[str]], around: Sequence[Sequence[str]] = ()) -> str:
    """The article of a page; if nothing stands in the host's places, all that is not beside an article."""
    held = set(map(tuple, around))
    kept = [(path, text) for path, text in blocks if not is_aside(path, held)]
    found = [text for path, text in kept if any(list(path[:len(p)]) == list(p) for p in places)]
    return "\n\n".join(found or [text for _, text in kept])


def _learn(pages: DataFrame) -> DataFrame:
    """``host`` and the ``places`` of its articles, as JSON."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for host, html in zip(batch.column("host").to_pylist(), batch.column(TEXT).to_pylist()):
                tree = page_tree(blocks_of(html or ""))
                found[host] = align(found[host], tree) if host in found else tree
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array([json.dumps(w) for w in found.values()], pa.string())], ["host", "wrapper"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for wrappers in batch.column("wrappers").to_pylist():
                whole, *others = map(json.loads, wrappers)
                for other in others:
                    whole = align(whole, other)
                merged.append(json.dumps(whole))
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(merged, pa.string())], ["host", "wrapper"])

    schema = "host string, wrapper string"
    wrappers = pages.mapInArrow(first, schema)
    gather = F.sort_array(F.collect_list("wrapper")).alias("wrappers")
    # A host with many pages has many wrappers; they are aligned in groups first.
    for deal in (F.pmod(F.xxhash64("wrapper"), F.lit(256)), F.lit(0)):
        wrappers = wrappers.groupBy("host", deal.alias("deal")).agg(gather).select("host", "wrappers").mapInArrow(merge, schema)
    return wrappers


def extract_text(
    df: DataFrame, html: str = "html", url: str = "url", keep: Sequence[str] = ("page_id", "url"), broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Columns ``keep`` with the main ``text`` of every page and its length ``n_chars``."""
    ship_package(df.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    kept = [c for c in keep if c not in ("text", "n_chars")]
    pages = df.select(*kept, host.alias("host"), F.col(html).cast("string").alias(TEXT))
    wrappers = _learn(pages.select("host", TEXT))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json.dumps(article_places(json.loads(w))) for w in batch.column("wrapper").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.string())], ["host", "places"])

    known = stored(wrappers.mapInArrow(places, "host string, places string"), "wrappers")
    size = known.agg(F.sum(F.length("host") + F.length("places"))).first()[0] or 0
    known = known.select(F.col("host").alias("_host"), F.col("places").alias("_places"))
    joined = pages.join(F.broadcast(known) if size <= broadcast_bytes else known, F.col("host") == F.col("_host"), "left")
    source = joined.select(*kept, "_places", TEXT)
    names = [*kept, "text", "n_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, TEXT, 4 << 20):
                found = [main_text(blocks_of(h or ""), *json.loads(p or "[[]]"))
                         for h, p in zip(part.column(TEXT).to_pylist(), part.column("_places").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())], names)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*kept).schema] + ["text string", "n_chars long"])
    return source.mapInArrow(run, schema)
