"""Main text of web pages by wrapper inference.

Pages of one host come from a template.  A wrapper is a regular expression
without alternatives over tags and texts, inferred by aligning the host's
pages one after the other: neighbouring equal stretches fold into a repeated
group, a stretch that only some pages have becomes optional, and a text that
differs between pages becomes a slot.  Texts that stay the same while the
pages' content changes belong to the template.

The main text is what fills the slots and repeated groups of one region: the
element that holds most text on the host's pages, where ``article`` or ``main``
is taken as a hint.  Parts marked as menus, notices, comments and the like are
left out.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoura.llm.ranks import fresh
from tesoura.llm.tasks import map_batches, send_package
from tesoura.sources.storage import checkpointed as materialize
from tesoura.sources.tables import read_table

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ITEMS = frozenset("li dt dd tr td th option".split())
ASIDE = frozenset("nav footer aside form button dialog menu select".split())
#: Words in class, id and role that mark a part as no main text.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement sponsor sponsored promo promotion banner cookie cookies consent notice newsletter subscribe signup "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus reply replies respond share sharing social "
    "related recommended widget popup modal overlay footer masthead toolbar pagination pager login search complementary contentinfo".split()
)
LONGEST_GROUP = 12
MOST_SHAPES = 40
#: Sizes from which on a wrapper or a slot gives up what few pages have, and small places count for the one around them.
MANY_NODES = 2000
MANY_PLACES = 200
MANY_TEXTS = 64
#: Longest stretches that are compared node by node, as the product of both lengths.
LARGEST_GRID = 1_000_000
#: A text belongs to the template if it is on so many different pages, and on that part of all pages of the host.
LEAST_PAGES = 3
TEMPLATE_PART = 0.9
#: Size in bytes up to which the wrappers of all hosts are broadcast, and into how many parts a host's pages are split beyond it.
BROADCAST_BYTES = 64 << 20
HOST_PARTS = 32

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|math|iframe|object|canvas|audio|video)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?:/>|>.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
MARKS = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
MARKED = re.compile("class|id|role|hidden", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _marks(name: str, rest: str) -> tuple[str, bool]:
    """A tag's label and whether its marks set it apart from the main text."""
    words, hidden = [], False
    for key, *values in MARKS.findall(rest):
        value = "".join(values)
        if key.lower() in ("hidden", "aria-hidden"):
            hidden |= value.lower() not in ("false", "until-found")
        else:
            words += value.split()
    aside = any(p.lower() in ASIDE_WORDS for w in words if not w.lower().startswith(("has-", "with-", "no-")) for p in PARTS.findall(w))
    label = ".".join([name, *sorted({re.sub(r"\d+", "0", w) for w in words})])
    return label, hidden or (aside and name not in ("html", "body", "article", "main"))


def tokens(html: str) -> Iterator[tuple[str, str, str, bool]]:
    """Tags and texts in page order: label, text (of label ``#``), place (labels of the open elements) and whether it is set apart.

    Label ``|`` without text marks the bound of a block.
    """
    # Open elements: name, place and whether they are set apart, each including what is around them.
    open_tags: list[tuple[str, str, bool]] = [("", "", False)]
    at = 0
    for tag in TOKEN.finditer(html):
        start, end = tag.span()
        _, place, apart = open_tags[-1]
        if start > at:
            yield "#", html[at:start], place, apart
        at = end
        _, closing, name, rest = tag.groups()
        if not name:
            continue
        name = name.lower()
        inline = name in INLINE
        if not inline:
            yield "|", "", place, apart
        if closing:
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == name:
                    del open_tags[depth:]
                    yield f"/{name}", "", place, apart
                    break
            continue
        label, aside = _marks(name, rest) if rest and MARKED.search(rest) else (name, False)
        if name in ASIDE or (name == "header" and not any(t[0] in ("article", "main") for t in open_tags)):
            aside = True
        if inline and not aside:
            continue
        if not inline and open_tags[-1][0] == "p":
            open_tags.pop()
        if name in VOID:
            continue
        if name in ITEMS and open_tags[-1][0] == name:
            open_tags.pop()
        _, around, outer = open_tags[-1]
        open_tags.append((name, around if name == "p" else f"{around}{label}/", outer or aside))
        yield label, "", place, apart
    if at < len(html):
        yield "#", html[at:], *open_tags[-1][1:]


def clean(text: str) -> str:
    """Character references decoded, white space turned into single spaces, trimmed."""
    return " ".join(unescape(text).split())


#: A node: its label, on how many pages it has which text (as a digest), up to three digests of the longest
#: texts of pages that have it, and the number of pages that have it.  In a repeated group it has several texts a page.
Node = list


def text_digest(place: str, text: str) -> str:
    """What tells a template's text: the same words elsewhere on the page are another text."""
    return xxhash.xxh64_hexdigest(f"{place} {text.strip()}")


def fold(page: Iterable[tuple[str, str, str, bool]]) -> tuple[list[Node], Counter]:
    """A page's nodes with repeated stretches folded, and the amount of text per place."""
    nodes: list[Node] = []
    labels: list[str] = []
    places: Counter = Counter()
    longest = ""
    for label, text, place, apart in page:
        if label == "|":
            continue
        if label == "#":
            text = text.strip()
            if not text:
                continue
            if not apart:
                places[place] += len(text)
                if len(text) > len(longest):
                    longest = text
            nodes.append([label, {text_digest(place, text): 1}, [], 1])
        else:
            nodes.append([label, {}, [], 1])
        labels.append(label)
        for size in range(1, min(LONGEST_GROUP, len(nodes) // 2) + 1):
            if labels[-1 - size] == label and labels[-size:] == labels[-2 * size : -size]:
                for old, new in zip(nodes[-2 * size : -size], nodes[-size:], strict=True):
                    old[1].update(new[1])
                del nodes[-size:], labels[-size:]
                break
    digest = xxhash.xxh64_intdigest(longest)
    for node in nodes:
        node[2] = [digest]
    return nodes, places


def _merge(a: Node, b: Node) -> Node:
    texts, pages = {**a[1], **{t: n + a[1].get(t, 0) for t, n in b[1].items()}}, a[3] + b[3]
    if len(texts) > MANY_TEXTS:
        texts = {t: n for t, n in texts.items() if 2 * n >= pages}
    return [a[0], texts, sorted({*a[2], *b[2]})[:LEAST_PAGES], pages]


def align(wrapper: list[Node], page: list[Node]) -> list[Node]:
    """The wrapper that covers both: what only one side has is kept as optional, texts that differ become slots.

    Equal beginnings and ends are matched first, so that a template around a
    long text is found at any length.  Middles too long to compare are optional.
    """
    first, second = [n[0] for n in wrapper], [n[0] for n in page]
    short = min(len(first), len(second))
    head = next((i for i in range(short) if first[i] != second[i]), short)
    tail = next((i for i in range(short - head) if first[-1 - i] != second[-1 - i]), short - head)
    merged = [_merge(a, b) for a, b in zip(wrapper[:head], page[:head], strict=True)]
    ends = len(first) - tail, len(second) - tail
    if (ends[0] - head) * (ends[1] - head) > LARGEST_GRID:
        merged += wrapper[head : ends[0]] + page[head : ends[1]]
    else:
        matcher = SequenceMatcher(None, first[head : ends[0]], second[head : ends[1]], autojunk=False)
        for kind, a, b, c, d in matcher.get_opcodes():
            ours, theirs = wrapper[head + a : head + b], page[head + c : head + d]
            merged += [_merge(x, y) for x, y in zip(ours, theirs, strict=True)] if kind == "equal" else ours + theirs
    return merged + [_merge(a, b) for a, b in zip(wrapper[ends[0] :], page[ends[1] :], strict=True)]


def rolled_up(places: Counter) -> Counter:
    """``places`` with the smallest ones counted for the place around them while there are many."""
    while len(places) > MANY_PLACES:
        small = sorted((p for p in places if p), key=places.get)[: len(places) - MANY_PLACES // 2]
        for place in small:
            places[place[: place.rfind("/", 0, -1) + 1]] += places.pop(place)
    return places


class Learner:
    """Wrappers of many hosts; pages of the same shape are merged before shapes are aligned."""

    def __init__(self) -> None:
        self.shapes: dict[str, dict[tuple, list[Node]]] = {}
        self.places: dict[str, Counter] = {}
        self.pages: Counter = Counter()

    def add(self, host: str, nodes: list[Node], places: Counter, pages: int = 1) -> None:
        shapes = self.shapes.setdefault(host, {})
        self.pages[host] += pages if nodes else 0
        shape = tuple(n[0] for n in nodes)
        shapes[shape] = align(shapes[shape], nodes) if shape in shapes else nodes
        if len(shapes) > MOST_SHAPES:
            merged = self.wrapper(host)
            self.shapes[host] = {tuple(n[0] for n in merged): merged}
        self.places[host] = rolled_up(self.places.get(host, Counter()) + places)

    def wrapper(self, host: str) -> list[Node]:
        """All shapes of a host in one; a long one keeps what at least half of the pages so far have."""
        merged: list[Node] = []
        pages = 0
        for nodes in sorted(self.shapes[host].values(), key=len, reverse=True):
            merged = align(merged, nodes) if merged else nodes
            pages += max((n[3] for n in nodes), default=0)
            if len(merged) > MANY_NODES:
                merged = [n for n in merged if 2 * n[3] >= pages]
        return merged

    def rows(self) -> pa.RecordBatch:
        """``host`` and ``wrapper``: nodes, amount of text per place and number of pages."""
        return _rows((h, [self.wrapper(h), self.places[h], self.pages[h]]) for h in self.shapes)


def _rows(found: Iterable[tuple[str, list]]) -> pa.RecordBatch:
    rows = [(host, json.dumps(wrapper)) for host, wrapper in found]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], names=["host", "wrapper"])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    learner = Learner()
    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            learner.add(host, *fold(tokens(html or "")))
            if len(learner.shapes) > 2000:
                yield learner.rows()
                learner = Learner()
    yield learner.rows()


def _joined(rows: pa.Table) -> Learner:
    learner = Learner()
    for host, wrapper in zip(rows["host"].to_pylist(), rows["wrapper"].to_pylist(), strict=True):
        nodes, places, pages = json.loads(wrapper)
        learner.add(host, nodes, Counter(places), pages)
    return learner


def _combine(rows: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_joined(rows).rows()])


def _conclude(rows: pa.Table) -> pa.Table:
    """What extraction needs of a host's wrapper: its main place and the digests of the template's texts."""
    learner = _joined(rows)

    def fixed(host: str) -> list[str]:
        most = TEMPLATE_PART * learner.pages[host]
        nodes = (n for n in learner.wrapper(host) if len(n[2]) >= LEAST_PAGES and n[3] >= most)
        return sorted({text for n in nodes for text, pages in n[1].items() if pages >= most})

    return pa.Table.from_batches([_rows((h, [main_place(learner.places[h]), fixed(h)]) for h in learner.shapes)])


def main_place(places: Counter) -> str:
    """The innermost place that still holds most of the text."""
    place, total = "", sum(places.values())
    while True:
        inner: Counter = Counter()
        for p, n in places.items():
            if p.startswith(place) and len(p) > len(place):
                inner[p[: p.index("/", len(place)) + 1]] += n
        best = max(inner, key=inner.get, default=None)
        if best is None or inner[best] * 2 <= total:
            return place
        place = best


def main_text(html: str, place: str, template: frozenset[str]) -> str:
    """The page's main text, given the host's main place and the digests of its template's texts.

    An ``article`` or ``main`` element tells the region; within it, the template decides what is the page's own.
    A block is the template's if all of its texts are, so that fixed words next to a slot stay.
    """
    page = list(tokens(html))
    texts = [t for t in page if t[0] == "#" and not t[3] and t[1].strip()]
    named = [t for t in texts if re.search(r"(?:^|/)(?:article|main)\b", t[2])]
    if any(re.search(r"(?:^|/)article\b", t[2]) for t in named):
        inside = re.compile(r"(?:^|/)article\b").search
    elif named:
        inside = re.compile(r"(?:^|/)main\b").search
    else:
        if not any(t[2].startswith(place) for t in texts):
            own: Counter = Counter()
            for t in texts:
                own[t[2]] += len(t[1])
            place = main_place(own)
        inside = lambda p: p.startswith(place)
    blocks, block, own_words = [], [], False
    for label, text, where, apart in [*page, ("|", "", "", False)]:
        if label == "|":
            if own_words:
                blocks.append(clean("".join(block)))
            block, own_words = [], False
        elif label == "#" and not apart and inside(where):
            block.append(text)
            own_words = own_words or (bool(text.strip()) and (not template or text_digest(where, text) not in template))
    return " ".join(b for b in blocks if b)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, tuple[str, frozenset[str]]] = {}
    for batch in batches:
        texts = []
        for html, wrapper in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if wrapper not in known:
                if len(known) > 2000:
                    known.clear()
                place, fixed = json.loads(wrapper)
                known[wrapper] = place, frozenset(fixed)
            texts.append(main_text(html or "", *known[wrapper]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but ``html_col``, with the page's main text as ``text`` and its length as ``n_chars``.

    A null or empty page has an empty text.  Pages without a readable URL
    share one wrapper.  Repeated rows come back once each.  Columns named
    ``text`` or ``n_chars`` are replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col).cast("string"), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/?#:]+)", 1), F.lit("")))
    source = F.col(html_col).cast("string")
    learned = map_batches(pages.select(host.alias("host"), source.alias("html")), _learn, "host string, wrapper string")
    send_package(pages.sparkSession)
    # Wrappers of a frequent host are combined in two steps, so that none of them gathers those of all tasks.
    learned = learned.withColumn("share", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
    learned = learned.groupBy("host", "share").applyInArrow(_combine, "host string, wrapper string")
    wrappers = materialize(learned.groupBy("host").applyInArrow(_conclude, "host string, wrapper string"))
    kept = [c for c in pages.columns if c.lower() not in (html_col.lower(), "text", "n_chars")]
    own, = fresh(pages, "own_host")
    rows = pages.select(F.struct(*kept).alias("row"), source.alias("html"), host.alias(own))
    size = wrappers.agg(F.sum(F.octet_length("host") + F.octet_length("wrapper"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        joined = rows.join(F.broadcast(wrappers), rows[own] == wrappers["host"])
    else:
        # Pages of a frequent host go to several tasks, each with a copy of the wrapper.
        part, = fresh(rows, "own_part")
        copies = wrappers.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        rows = rows.withColumn(part, F.pmod(F.xxhash64("html"), F.lit(HOST_PARTS)).cast("int"))
        joined = rows.join(copies, (rows[own] == copies["host"]) & (rows[part] == copies["part"]))
    joined = joined.select("row", "html", "wrapper")
    texts = map_batches(joined, _extract, f"row {joined.schema['row'].dataType.simpleString()}, text string")
    return texts.select(*(F.col(f"row.`{c}`").alias(c) for c in kept), "text", F.char_length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages``: ``page_id``, ``url``, ``text``, ``n_chars``."""
    return extract_text(read_table(spark, tables_dir, "pages"))
