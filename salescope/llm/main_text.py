"""Main text of web pages by wrappers inferred for each template of a host.

Pages with the same containers share a template. Its wrapper is a regular expression without unions over what shapes a page:
containers, text slots, optional groups and repeated groups. It starts as one page and is aligned with all others, one at a time:

* a part that repeats itself becomes a repeated group;
* where two texts differ, the wrapper gets a text slot;
* containers that only one side has become an optional group.

The article of the template is then the smallest container that holds all text of slots and repeated groups outside menus, adverts
and comments, and every page of the template is cut there. Wrappers align with each other as pages do. So each task infers those of
its own pages, and only they are shuffled and merged: first in parts, so that no task gets all wrappers of a very common template.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.rows import stored

#: Wrappers up to this number are sent to every executor (some 50 bytes each); more are joined by a shuffle.
BROADCAST_TEMPLATES = 500_000
#: Longest run of wrapper parts that is looked for as a repeated group.
LONGEST_REPEAT = 12
#: Wrapper parts that a task holds before it sends its wrappers on.
HELD_PARTS = 200_000
#: Groups of tasks whose wrappers are merged before those of a whole template are.
MERGE_PARTS = 64
_WRAPPERS = "host string, template long, pages long, wrapper binary"

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|title|iframe|select|button|textarea)\b(?:(?<=<svg)[^>]*/>|.*?(?:</\1\s*>|$))"
    r"|<[/!?]?[a-z](?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?:>|$)|<[/!?]?[a-z][^>]*(?:>|$)|[^<]+|<",
    re.S | re.I,
)
TAG = re.compile(r"<(/?)([a-z][a-z0-9-]*)", re.I)
NAMED = re.compile(r"\s(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = {"article", "main", "section", "div", "td", "body"}
#: Elements that end a block of text; others, such as links and line breaks, lie within one.
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th thead tbody blockquote pre figure figcaption hr header footer nav aside form details summary address".split())
#: Elements that may lack an end tag, and the opening tags that end them.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"}}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in an element's class, id or role, that mark what is no part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
SHAPES = CONTAINERS | ASIDE
ASIDE_WORD = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|comments?|respond|replies|disqus|cookies?|consent|notice|newsletter|subscribe"
    r"|sidebar|menu|navigation|navbar|breadcrumbs?|footer|header|masthead|share|sharing|social|related|popup|modal|widget)(?:$|[\s_-])", re.I
)
#: Ids of these are often made from their title, so words inside an id don't tell what they are; a heading's id tells nothing.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TITLED = {"article", "section"}
DIGITS = re.compile(r"[0-9]+")
ID, ID_OF_WORDS = re.compile(r"#\S+"), re.compile(r"#[^\s_-]*[_-]\S*")


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """``(kind, text)`` of a page: an opening tag with its class, id (after a ``#``) and role, a closing tag, or ``("", text)``.

    Numbers in names, such as a post's, count as equal. A body's names say what the page is about, so they are left out.
    """
    for found in TOKEN.finditer(page):
        token = found.group()
        if token[0] != "<" or token == "<":
            yield "", token
        elif not found.group(1) and (tag := TAG.match(token)):
            name = tag.group(2).lower()
            if tag.group(1) or name in ("html", "body"):
                yield tag.group(1) + name, ""
            else:
                named = (("#" if n.lower() == "id" else "") + (a or b or c) for n, a, b, c in NAMED.findall(token))
                yield DIGITS.sub("0", " ".join([name, *named])) if name not in HEADINGS else " ".join([name, *named]), ""


@dataclass
class Node:
    """A part of a wrapper. ``kind`` is a tag, "" for text or, for a repeated group, the kinds in it."""

    kind: str | tuple[str, ...]
    text: str | None = ""  # digest of a fixed text; None: a slot
    size: int = 0  # characters of the fixed text
    varying: int = 0  # characters that slots and repeated groups have held here
    optional: bool = False


def outline(page: Iterable[tuple[str, str]]) -> list[Node]:
    """What shapes a page: its containers and elements that are no part of an article, and the text between them."""
    nodes, text, asides = [], [], []

    def end_text() -> None:
        if joined := "".join(text).strip():
            nodes.append(Node("", hashlib.blake2b(joined.encode("utf-8", "replace"), digest_size=8).hexdigest(), len(joined)))
        text.clear()

    for kind, part in page:
        if not kind:
            text.append(part)
            continue
        tag = kind.lstrip("/").split(" ")[0]
        if asides and kind[0] != "/" and tag in ENDED_BY.get(asides[-1], ()):
            end_text()
            nodes.append(Node(f"/{asides.pop()}"))
        if kind[0] == "/" and tag in asides:
            asides = asides[: len(asides) - 1 - asides[::-1].index(tag)]
        elif tag not in SHAPES:
            if kind[0] == "/" or tag in VOID or not is_aside(kind):
                continue
            asides.append(tag)
        end_text()
        nodes.append(Node(kind))
    end_text()
    return fold(nodes)


def balanced(kinds: list) -> bool:
    """Whether a run of kinds closes the elements that it opens and no others."""
    depth = 0
    for kind in kinds:
        if isinstance(kind, str) and kind:
            depth += -1 if kind[0] == "/" else 1
            if depth < 0:
                return False
    return depth == 0


def fold(nodes: list[Node]) -> list[Node]:
    """The nodes with parts that repeat at once as one node each."""
    kinds, folded, at = [node.kind for node in nodes], [], 0
    while at < len(nodes):
        for length in range(2, LONGEST_REPEAT + 1):
            end = at + length
            unit = kinds[at:end]
            if unit != kinds[end : end + length] or not balanced(unit):
                continue
            while unit == kinds[end : end + length]:
                end += length
            aside = any(isinstance(kind, str) and kind and is_aside(kind) for kind in unit)
            amount = 0 if aside else sum(node.size + node.varying for node in nodes[at:end])
            folded.append(Node(tuple(unit), None, 0, amount, all(node.optional for node in nodes[at:end])))
            at = end
            break
        else:
            folded.append(nodes[at])
            at += 1
    return folded


@dataclass
class Wrapper:
    nodes: list[Node] = field(default_factory=list)

    def align(self, other: list[Node]) -> None:
        """Generalise the wrapper so that it also fits another page or wrapper."""
        merged: list[Node] = []
        ours, new = [n.kind for n in self.nodes], [n.kind for n in other]
        same = [("equal", 0, len(ours), 0, len(new))]
        for change, a, b, c, d in same if ours == new else SequenceMatcher(None, ours, new, autojunk=False).get_opcodes():
            if change != "equal":
                merged += [Node(n.kind, n.text, n.size, n.varying, True) for n in self.nodes[a:b] + other[c:d]]
                continue
            for one, two in zip(self.nodes[a:b], other[c:d], strict=True):
                optional = one.optional or two.optional
                if one.text is None or one.text != two.text:
                    merged.append(Node(one.kind, None, 0, one.varying + two.varying + one.size + two.size, optional))
                else:
                    merged.append(Node(one.kind, one.text, one.size, 0, optional))
        self.nodes = merged if ours == new else fold(merged)

    def article(self) -> str:
        """The kind of the smallest container with all varying text that is no aside; empty if there is none."""
        held, inside, total, skip = {}, [], 0, 0
        for node in self.nodes:
            kind = node.kind
            if isinstance(kind, str) and kind:
                name = kind.lstrip("/").split(" ")[0]
                if kind[0] == "/":
                    own = [k for k, (n, _) in enumerate(inside) if n == name]
                    inside = inside[: own[-1]] if own else inside
                elif name in CONTAINERS or is_aside(kind):
                    inside.append((name, kind))
                continue
            amount = node.varying or (node.size if node.optional else 0)
            if amount and not any(is_aside(k) for _, k in inside):
                total += amount
                for k in dict.fromkeys(k for _, k in inside):
                    held[k] = held.get(k, 0) + amount
        whole = [kind for kind, amount in held.items() if amount == total]
        return whole[-1] if whole else ""


@lru_cache(1 << 14)
def is_aside(kind: str) -> bool:
    name, _, named = kind.partition(" ")
    if name in HEADINGS:
        named = ID.sub("", named)
    elif name in TITLED:
        named = ID_OF_WORDS.sub("", named)
    named = named.replace("#", " ")
    return name in ASIDE or bool(named and name not in ("body", "html") and ASIDE_WORD.search(named))


def template_of(page: Iterable[tuple[str, str]]) -> int:
    """A number that pages with the same containers share."""
    containers = sorted({kind for kind, _ in page if kind and kind.split(" ")[0] in CONTAINERS and not is_aside(kind)})
    return int.from_bytes(hashlib.blake2b("\n".join(containers).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def infer_article(pages: list[str]) -> str:
    """Where pages of one template have their article."""
    wrapper = Wrapper(outline(tokens(pages[0])))
    for page in pages[1:]:
        wrapper.align(outline(tokens(page)))
    return wrapper.article()


def still_open(aside: list[str], kind: str, outside: dict[str, int]) -> tuple[list[str], bool]:
    """The open elements of a left-out part after a tag, and whether the tag belongs to the part.

    An element without an end tag ends where browsers end it: at the next one of its kind or with its parent. ``outside`` counts
    the open elements around the part.
    """
    tag = kind.lstrip("/").split(" ")[0]
    if kind[0] == "/":
        if tag in aside:
            return aside[: len(aside) - 1 - aside[::-1].index(tag)], True
        ends = outside.get(tag, 0) > 0 and (tag != "p" or aside[0] not in BLOCKS)
        return ([], False) if ends else (aside, True)
    while aside and tag in ENDED_BY.get(aside[-1], ()):
        aside = aside[:-1]
    if not aside:
        return [], False
    return ([*aside, tag] if tag not in VOID and (tag in BLOCKS or tag == aside[0]) else aside), True


def cut_text(page: str, article: str) -> str:
    """The text of the page's ``article`` container: a line for each block, without what is no part of it."""
    own = list(tokens(page))
    kinds = {kind for kind, _ in own}
    article = next((k for k in (article, "article", "main") if k in kinds), "")
    name, blocks, text = article.split(" ")[0], [], []
    depth, aside, outside = (0 if article else 1), [], {}
    for kind, part in own:
        if not kind:
            if depth and not aside:
                text.append(part)
            continue
        closing, tag = kind[0] == "/", kind.lstrip("/").split(" ")[0]
        if tag in BLOCKS and text:
            blocks.append("".join(text))
            text = []
        elif tag == "br" and text:
            text.append(" ")
        if aside:
            aside, within = still_open(aside, kind, outside)
            if within:
                continue
        if depth and not closing and tag not in VOID and kind != article and is_aside(kind):
            aside = [tag]
            continue
        if tag not in VOID:
            outside[tag] = max(0, outside.get(tag, 0) + (-1 if closing else 1))
        if article and tag == name and (depth or kind == article):
            depth += -1 if closing else 1
    blocks.append("".join(text))
    return "\n".join(block for b in blocks if (block := " ".join(unescape(b).split())))


def _rows(found: list[tuple[str, int, int, Wrapper]]) -> pa.RecordBatch:
    hosts, templates, pages, wrappers = zip(*found, strict=True) if found else ([], [], [], [])
    nodes = [pickle.dumps([(n.kind, n.text, n.size, n.varying, n.optional) for n in wrapper.nodes]) for wrapper in wrappers]
    columns = [pa.array(hosts, pa.string()), pa.array(templates, pa.int64()), pa.array(pages, pa.int64()), pa.array(nodes, pa.binary())]
    return pa.record_batch(columns, names=["host", "template", "pages", "wrapper"])


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each template among the pages of a task."""
    held: dict[tuple[str, int], tuple[int, Wrapper]] = {}
    parts = 0
    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            own = list(tokens(page))
            key, nodes = (host, template_of(own)), outline(own)
            pages, wrapper = held.get(key, (0, Wrapper(nodes)))
            before = len(wrapper.nodes) if pages else 0
            if pages:
                wrapper.align(nodes)
            held[key] = pages + 1, wrapper
            parts += len(wrapper.nodes) - before
            if parts > HELD_PARTS:
                yield _rows([(*k, *v) for k, v in held.items()])
                held, parts = {}, 0
    yield _rows([(*k, *v) for k, v in held.items()])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each template from rows sorted by template; one is held at a time."""
    key, pages, wrapper = None, 0, Wrapper()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            nodes = [Node(*values) for values in pickle.loads(row["wrapper"])]
            if (row["host"], row["template"]) == key:
                wrapper.align(nodes)
                pages += row["pages"]
                continue
            if key:
                done.append((*key, pages, wrapper))
            key, pages, wrapper = (row["host"], row["template"]), row["pages"], Wrapper(nodes)
        yield _rows(done)
    if key:
        yield _rows([(*key, pages, wrapper)])


def _articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _merge(batches):
        found = [Wrapper([Node(*values) for values in pickle.loads(nodes)]).article() for nodes in batch.column("wrapper").to_pylist()]
        yield batch.drop_columns(["wrapper"]).append_column("article", pa.array(found, pa.string()))


def _add_template(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("template", pa.array([template_of(tokens(page or "")) for page in batch.column("html").to_pylist()], pa.int64()))


def find_articles(pages: DataFrame) -> DataFrame:
    """``host``, ``template``, its number of ``pages`` and the ``article`` container, from all ``pages`` (``host``, ``html``)."""
    found = pages.where("html != ''").select("host", "html").mapInArrow(_infer, _WRAPPERS)
    part = F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_PARTS))
    order = ["host", "template", "wrapper"]
    found = found.repartition("host", "template", part).sortWithinPartitions(*order).mapInArrow(_merge, _WRAPPERS)
    found = found.repartition("host", "template").sortWithinPartitions(*order)
    return found.mapInArrow(_articles, "host string, template long, pages long, article string")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [cut_text(page or "", article or "") for page, article in zip(batch.column("html").to_pylist(), batch.column("article").to_pylist(), strict=True)]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space within a block becomes one space, and blocks are joined by a line feed. A
    null or empty page has an empty text. Pages without a host in their url count as one host. A page that shares its template
    with no other is cut where most pages of its host are, or else at an article or main element or at its body. Rows that repeat
    a page_id each get a row; other columns are ignored, and an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    page_id = F.col("page_id").cast("long")
    pages = pages.select(page_id.alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    found = stored(find_articles(pages), "templates").where("article != ''")
    usual = found.groupBy("host", "article").agg(F.sum("pages").alias("pages")).groupBy("host").agg(F.max(F.struct("pages", "article"))["article"].alias("usual"))
    if found.count() <= BROADCAST_TEMPLATES:
        found, usual = F.broadcast(found), F.broadcast(usual)
    pages = pages.mapInArrow(_add_template, "page_id long, url string, html string, host string, template long")
    pages = pages.join(found.drop("pages"), ["host", "template"], "left").join(usual, "host", "left")
    pages = pages.select("page_id", "url", "html", F.coalesce("article", "usual").alias("article"))
    return pages.mapInArrow(_cut, "page_id long, url string, text string")
