"""Main text of web pages by wrappers that are inferred per host.

A page becomes a stream of text blocks, each named by the elements it lies in. Menus, notices
and the like are left out, so pages that differ in nothing else are one stream. Streams of
one host are aligned into a wrapper, a regular expression without alternatives: blocks that
follow each other alike become repeated groups, blocks that some pages lack become optional
ones, and texts that differ become slots. Wrappers align with each other in the same way,
so a host's pages are folded in rounds of small groups, whatever their number.

A wrapper's slots are where a host's pages have their main text; what all of them say at one
place is the host's. Each page gives its blocks at the slots in its article element, else in
its main element, else in its body, as pages of one host may follow different templates.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.llm.storage import stored
from consentlake.llm.vectorized import arrow_column

#: Elements that don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never the page's text.
HIDDEN = frozenset("script style template noscript head title svg math iframe object canvas select option datalist textarea button audio video".split())
#: Elements around the article's text, and words of class and id names that say the same.
ASIDE = frozenset("nav header footer aside form menu dialog search fieldset".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notification overlay pager pagination popup promo recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words by which a class name tells a page's state or layout, as in has-sidebar or comments-open.
STATES = frozenset("closed disabled enabled has hide hidden is no none off on open show with without".split())
#: Elements that hold the main text whatever they are called.
TEXT = frozenset("html body main article".split())
#: Other pages that must say the same at a place before it counts as the host's own text there.
OTHERS = 4
#: Elements that a new element of these ends, if it wasn't closed.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Longest group of blocks that is looked for as a repetition.
GROUP = 6
#: Wrappers that are folded into one at a time.
FOLD = 64


class _Blocks(HTMLParser):
    """Splits a page into text blocks, each with the path of the elements around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self._open: list[tuple[str, str]] = []
        self._text: list[str] = []

    def end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(("/".join(name for _, name in self._open if name), text))
            self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            named = next((value for key, value in attrs if key in ("class", "id") and value), None)
            if tag == "br":
                self._text.append(" ")
            elif tag not in VOID and named and _named_aside(named):
                self.end_block()
                self._open.append((tag, "!" + tag))
            return
        self.end_block()
        ended = CLOSES.get(tag, {"p"} if tag not in HIDDEN else set())
        while self._open and self._open[-1][0] in ended:
            self._open.pop()
        if tag in VOID:
            return
        names = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value)
        hidden = any(key == "hidden" or key == "aria-hidden" and value == "true" for key, value in attrs)
        inside = any(name in ("article", "main") for _, name in self._open)
        aside = tag in HIDDEN or hidden or (tag in ASIDE and not (tag == "header" and inside)) or (tag not in HEADINGS | TEXT and _named_aside(names)) or (tag == "article" and "comment" in names.lower().split())
        if tag == "main":  # what holds it isn't beside it
            self._open = [(name, name if name not in ASIDE | HIDDEN else mark) for name, mark in self._open]
        self._open.append((tag, ("!" if aside else "") + tag))

    def handle_endtag(self, tag: str) -> None:
        at = next((at for at in range(len(self._open) - 1, -1, -1) if self._open[at][0] == tag), None)
        if at is not None:
            self.end_block()
            del self._open[at:]
        elif tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1][0] in HIDDEN):
            self._text.append(data)


def _named_aside(names: str) -> bool:
    for name in names.split():
        words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words & ASIDE_NAMES and not words & STATES:
            return True
    return False


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """A page's text blocks in order: path and text. A ``!`` marks what lies beside the article."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


@dataclass
class Node:
    """A part of a wrapper: a block (with its path), or a group of parts.

    ``text`` is a digest of what all pages say there, or None if they differ (a slot); ``others`` counts
    the pages that have the part besides the first.
    """

    path: str = ""
    parts: list[Node] = field(default_factory=list)
    text: str | None = None
    others: int = 0
    optional: bool = False
    repeated: bool = False

    @property
    def key(self) -> str:
        return f"({' '.join(part.key for part in self.parts)})" if self.parts else self.path


def _same(a: Node, b: Node, others: Callable[[int, int], int] = max) -> Node:
    """Unite two nodes with the same key."""
    return replace(
        a, parts=[_same(x, y, others) for x, y in zip(a.parts, b.parts, strict=True)], text=a.text if a.text == b.text else None,
        others=others(a.others, b.others), optional=a.optional or b.optional, repeated=a.repeated or b.repeated,
    )


def fold(nodes: list[Node]) -> list[Node]:
    """Turn parts that follow each other alike into repeated groups, short groups first."""
    for length in range(1, GROUP + 1):
        result: list[Node] = []
        keys: list[str] = []
        for node in nodes:
            result.append(node)
            keys.append(node.key)
            if length == 1:
                if len(keys) > 1 and keys[-1] == keys[-2]:
                    result[-2:] = [replace(_same(result[-2], result[-1]), repeated=True)]
                    keys.pop()
                continue
            group = f"({' '.join(keys[-length:])})"
            if len(keys) > length and keys[-length - 1] == group:
                again = Node(parts=result[-length:])
                result[-length - 1 :] = [replace(_same(result[-length - 1], again), repeated=True)]
                keys[-length:] = []
            elif len(keys) >= 2 * length and keys[-length:] == keys[-2 * length : -length]:
                one, other = Node(parts=result[-2 * length : -length]), Node(parts=result[-length:])
                result[-2 * length :] = [replace(_same(one, other), repeated=True)]
                keys[-2 * length :] = [group]
        nodes = result
    return nodes


def align(a: list[Node], b: list[Node]) -> list[Node]:
    """Align two wrappers; what only one of them has becomes optional."""
    result: list[Node] = []
    maybe = lambda nodes: [replace(node, optional=True) for node in nodes]
    for kind, a1, a2, b1, b2 in SequenceMatcher(None, [n.key for n in a], [n.key for n in b], autojunk=False).get_opcodes():
        result += [_same(x, y, lambda one, other: one + other + 1) for x, y in zip(a[a1:a2], b[b1:b2], strict=True)] if kind == "equal" else maybe(a[a1:a2]) + maybe(b[b1:b2])
    return fold(result)


def _leaves(nodes: list[Node]) -> Iterator[Node]:
    for node in nodes:
        yield from _leaves(node.parts) if node.parts else (node,)


def text_paths(wrapper: list[Node]) -> list[list[str]]:
    """Paths that may hold a page's main text, in lists of falling preference.

    These are the paths in article elements, in main elements, the varied ones in the body,
    and all. A page's text lies at the first list of which it has any block. Text that all
    pages of a host share belongs to the host, in the article too, unless a page has nothing
    else there.
    """
    slots = list(_leaves(wrapper))
    # One text may stand at several places of a wrapper, if pages order their blocks differently.
    places = Counter((node.path, node.text) for node in slots)
    varied = {node.path for node in slots if node.text is None or not node.others and places[node.path, node.text] == 1}
    said: dict[str, set[str | None]] = {}
    for node in slots:
        said.setdefault(node.path, set()).add(node.text if node.others >= OTHERS else None)
    own = {path for path, texts in said.items() if len(texts) == 1 and None not in texts}
    within = lambda element: {node.path for node in slots if element in node.path.split("/")}
    article, main = within("article"), within("main")
    return [sorted(paths) for paths in (article - own, article, main - own, main, varied, {node.path for node in slots})]


def _dump(wrapper: list[Node]) -> str:
    def values(node: Node) -> dict:
        return {name: value for name, value in vars(node).items() if value} | ({"parts": [values(part) for part in node.parts]} if node.parts else {})

    return json.dumps([values(node) for node in wrapper])


def _load(text: str) -> list[Node]:
    def node(values: dict) -> Node:
        return Node(**values | {"parts": [node(part) for part in values.get("parts", [])]})

    return [node(values) for values in json.loads(text)]


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def _parse(pages: pa.Array) -> pa.Array:
    blocks, streams = [], []
    for page in pages:
        found = page_blocks(page.as_py())
        blocks.append([{"path": path, "text": text} for path, text in found])
        streams.append(_dump(fold([Node(path=path, text=_digest(text)) for path, text in found if "!" not in path])))
    return pa.StructArray.from_arrays(
        [pa.array(blocks, pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))), pa.array(streams, pa.string())], ["blocks", "stream"]
    )


def _merge(groups: pa.Array) -> pa.Array:
    merged = []
    for group in groups:
        first, *rest = sorted(group.as_py())
        wrapper = _load(first)
        for other in rest:
            wrapper = align(wrapper, _load(other))
        merged.append(_dump(wrapper))
    return pa.array(merged, pa.string())


def infer_wrappers(streams: DataFrame) -> DataFrame:
    """Fold the streams of each host (host, stream) into one wrapper: host, wrapper.

    Each round folds groups of about 64, so no task gets all pages of a host. Equal streams
    add nothing to a wrapper; one of them is kept, as all would fall into one group.
    """
    merge = arrow_column(_merge, "string")
    level = stored(streams.select("host", "stream").distinct())
    while True:
        left = level.groupBy("host").agg(F.count("*").alias("streams"))
        most = left.agg(F.max("streams")).first()[0] or 0
        group = F.pmod(F.xxhash64("stream"), F.ceil(F.col("streams") / FOLD))
        # Dealt anew, as the join may have left all streams of a host in one task.
        dealt = level.join(left, "host").withColumn("part", group).repartition("host", "part")
        folded = dealt.groupBy("host", "part").agg(F.collect_list("stream").alias("group")).select("host", merge("group").alias("stream"))
        if most <= FOLD:
            return stored(folded.withColumnRenamed("stream", "wrapper"))
        level = stored(folded.distinct())


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text.

    Blocks are joined by a line break; inside a block, white space is one space. Null and
    empty pages give an empty text. Pages without url share a wrapper. Repeated rows are
    extracted one by one.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    parsed = arrow_column(_parse, "struct<blocks:array<struct<path:string,text:string>>,stream:string>")
    blocks = stored(pages.select("page_id", "url", host.alias("host"), parsed("html").alias("found")).select("page_id", "url", "host", "found.*"))
    slots = arrow_column(lambda wrappers: pa.array([text_paths(_load(w.as_py())) for w in wrappers], pa.list_(pa.list_(pa.string()))), "array<array<string>>")
    paths = stored(infer_wrappers(blocks.select("host", "stream")).select("host", slots("wrapper").alias("slots")))
    chosen = F.filter("blocks", lambda block: F.array_contains(F.col("level"), block["path"]))
    level = F.filter("slots", lambda paths: F.arrays_overlap(paths, F.col("blocks.path")))
    text = F.array_join(F.transform(chosen, lambda block: block["text"]), "\n")
    return blocks.join(paths, "host", "left").withColumn("level", F.get(level, F.lit(0))).select("page_id", "url", F.coalesce(text, F.lit("")).alias("text"))
