"""Main text of web pages, with the help of templates deduced from pages of the same host."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.plan import let
from tickvault.llm.storage import staged

#: Elements whose content is read as text, not markup, up to their end tag.
RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template", "svg")

#: Elements that are never part of an article.
OUTSIDE = frozenset(("aside", "button", "datalist", "dialog", "footer", "form", "head", "header", "menu", "nav", "object", "select", *RAW))

#: Classes, ids and roles that mark what isn't the article.  Longer names such as ``header-fixed`` or ``social-history`` say too little.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo"
    " cookie cookies disqus footer header menu nav navbar navigation newsletter notice notices pagination popup promo promoted related replies"
    " search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)

#: Elements that hold or head the article, whatever they are called.
PROPER = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5"
    " h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: Characters from which a block counts as prose, not as a label or a menu entry, in templates and beside an article.
PROSE, PROSE_BESIDE = 100, 40

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Attributes up to the end of a tag.  A quote only hides a ``>`` after an equals sign; a stray one is part of a name.
ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>"
    rf"|<(?P<raw>{'|'.join(RAW)})\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<names>{ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass
class Block:
    """A block of text, and the open elements around it from the outside in."""

    text: str
    path: tuple[str, ...]
    outside: bool


def _names(attributes: str) -> tuple[str, ...]:
    return tuple(sorted({w for m in NAMED.findall(attributes) for w in "".join(m).lower().split()})) if attributes else ()


def blocks_of(page: str) -> list[Block]:
    """The page's blocks in order, white space collapsed and character references decoded.

    Elements left open are closed by the end tag of one around them, so stray
    markup can't hide the rest of a page.
    """
    found: list[Block] = []
    open_tags: list[tuple[str, str, bool]] = []
    parts: list[str] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(Block(text, tuple(t[1] for t in open_tags if t[0] in BLOCKS), any(t[2] for t in open_tags)))

    at = 0
    for mark in MARKUP.finditer(page):
        parts.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag in BLOCKS:
            close()
        if mark["end"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None and (tag in BLOCKS or not any(t[0] in BLOCKS for t in open_tags[depth:])):
                if tag not in BLOCKS and open_tags[depth][2]:
                    close()
                del open_tags[depth:]
        elif tag not in VOID:
            if tag == "p":
                # A paragraph ends where the next begins.
                while open_tags and open_tags[-1][0] not in BLOCKS or open_tags and open_tags[-1][0] == "p":
                    open_tags.pop()
            # Such elements often carry the page's own number in their names.
            names = () if tag in PROPER else _names(mark["names"])
            outside = tag in OUTSIDE or not OUTSIDE_NAMES.isdisjoint(names)
            if outside and tag not in BLOCKS:
                close()
            open_tags.append((tag, ".".join((tag, *names)), outside))
    parts.append(page[at:])
    close()
    return found


def _key(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\x1f".join(parts)) - (1 << 63)


def _inside(page: str) -> tuple[list[Block], list[int], int]:
    """The page's blocks that may belong to an article, the token of each, and a key that equal pages share."""
    blocks = [b for b in blocks_of(page) if not b.outside]
    tokens = [_key(*b.path, "", b.text) for b in blocks]
    return blocks, tokens, _key(*map(str, tokens))


MARKS = "host string, page long, place int, token long, chars int, role long, times int"


def _marks(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 7
    kinds = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in MARKS.split(", ")])


def _counted(host: str, page: int, marks: list[tuple[int, int, int, int]]) -> Iterator[tuple]:
    """Rows of ``MARKS`` from (place, token, chars, role); the first mark of each role says how often it occurs."""
    times = Counter(m[3] for m in marks)
    for mark in marks:
        yield host, page, *mark, times.pop(mark[3], 0)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marks of each page that has text.

    Token 0 is the page itself.  Block i is at place 2i + 1, and its element at 2i if all
    blocks in such elements of the page say the same.
    """
    for batch in batches:
        rows: list[tuple] = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            blocks, tokens, key = _inside(page)
            if not blocks:
                continue
            said = defaultdict(set)
            for b, token in zip(blocks, tokens, strict=True):
                said[b.path].add(token)
            marks = [(-1, 0, sum(len(b.text) for b in blocks), 0)]
            for i, (b, token) in enumerate(zip(blocks, tokens, strict=True)):
                if len(said[b.path]) == 1:
                    element = _key(*b.path)
                    marks.append((2 * i, element, 0, element))
                marks.append((2 * i + 1, token, len(b.text), token))
            rows += _counted(host, key, marks)
        yield _marks(rows)


def nested_roles(marks: list[tuple[int, int, int | None, int, int]]) -> list[int]:
    """The role of each (token, role, class, pages of the class, tokens of the class) of a page, in page order.

    A class is open from its first token to its last, and classes nest.  Where two
    cross, the one on fewer pages is cut, and its parts lie in different slots of the
    other.  Tokens of a class keep their role; any other token's role is told by the slot it is in.
    """
    roles: list[int] = []
    around: list[tuple[int, int, int]] = []  # class, its pages, its latest role
    left: dict[int, int] = {}
    for token, role, group, pages, members in marks:
        if group is None:
            roles.append(_key(str(token), str(around[-1][2])) if around else token)
            continue
        roles.append(role)
        at = next((i for i, a in enumerate(around) if a[0] == group), len(around))
        if any(a[1] > pages for a in around[at + 1 :]):
            del around[at]
        else:
            del around[at:]
        left[group] = left.get(group, members) - 1
        if left[group]:
            around.append((group, pages, role))
        else:
            del left[group]
    return roles


def _nest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for host, page, marks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            roles = nested_roles([(m["token"], m["role"], m["vector"], m["pages"], m["members"]) for m in marks])
            rows += _counted(host, page, [(m["place"], m["token"], m["chars"], r) for m, r in zip(marks, roles, strict=True)])
        yield _marks(rows)


def deduce_templates(pages: DataFrame, least_pages: int) -> DataFrame:
    """(``host``, ``page``, ``places``): which blocks of each page belong to a template of its host.

    Tokens are blocks of text with the elements around them, and those elements.  Tokens
    whose numbers of occurrences agree on every page form an equivalence class; a
    class is kept as a checksum of that vector, so it is combined before it is
    shuffled.  A class needs ``least_pages`` pages and two tokens, as a single text can
    recur by chance; in the end, single ones on half of the host's pages are taken too.  So layouts that only some pages
    have, and parts that a page repeats, are found too.

    The classes of a page are nested (see ``nested_roles``).  A text that stands in different
    slots then counts as different tokens, which can form new classes, until no more are found.

    Equal pages count once, and pages without text don't count.  Neither do pages with
    more recurring prose than text of their own: they are edited copies of an article, which
    isn't a template.  Hosts with fewer than ``least_pages`` pages that count have no template.
    """
    tokens = staged(pages.select("host", "html").mapInArrow(_tokens, MARKS).distinct(), "page-tokens")
    often = tokens.where("times > 0").groupBy("host", "token").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    marks = tokens.join(often.select("host", "token"), ["host", "token"], "left_semi")
    text, recurring = F.sum(F.when(F.col("token") == 0, F.col("chars"))), F.when(F.col("token") != 0, F.col("chars"))
    prose = F.sum(F.when(recurring >= PROSE, recurring).otherwise(0))
    copies = marks.groupBy("host", "page").agg(text.alias("text"), F.sum(recurring).alias("recurring"), prose.alias("prose"))
    copies = staged(copies.where("prose > text - recurring").select("host", "page"), "copied-pages")
    marks, found = staged(marks.select(*tokens.columns), "marks"), 0
    while True:
        vector = F.bit_xor(F.xxhash64("page", "times")).alias("vector")
        counted = marks.where("times > 0").join(copies, ["host", "page"], "left_anti").groupBy("host", "role").agg(vector, F.count("*").alias("pages"))
        counted = staged(counted.where(F.col("pages") >= least_pages), "roles")
        members = F.count("*").over(Window.partitionBy("host", "vector", "pages")).alias("members")
        classes = staged(counted.select("*", members).where("members > 1"), "classes")
        before, found = found, classes.count()
        if found <= before:
            break
        mark = F.struct("place", "token", "chars", "role", "vector", "pages", "members")
        ordered = marks.join(classes, ["host", "role"], "left").groupBy("host", "page").agg(F.sort_array(F.collect_list(mark)).alias("marks"))
        marks = staged(ordered.mapInArrow(_nest, MARKS), "marks")
    whole = counted.where("role = 0").select("host", F.col("pages").alias("all_pages"))
    usual = counted.join(whole, "host").where("2 * pages >= all_pages").select("host", "role")
    fixed = marks.where("place % 2 = 1").join(classes.select("host", "role").union(usual).distinct(), ["host", "role"], "left_semi")
    return fixed.groupBy("host", "page").agg(F.collect_set(F.expr("place div 2").cast("int")).alias("places"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's key and blocks; ``part`` is 0 in an article element, 1 in a main element and 2 elsewhere, ``around`` stands for the elements."""
    for batch in batches:
        keys, texts, parts, around, ends = [], [], [], [], [0]
        for page_id, page in zip(batch.column(0), batch.column(3), strict=True):
            blocks, _, key = _inside(page.as_py())
            # Pages without text have no template; keys of their own spread them.
            keys.append(key if blocks else _key("", str(page_id)))
            texts += [b.text for b in blocks]
            parts += [0 if "article" in b.path else 1 if "main" in b.path else 2 for b in blocks]
            around += [_key(*b.path) for b in blocks]
            ends.append(len(texts))
        fields = [pa.array(texts, pa.string()), pa.array(parts, pa.int32()), pa.array(around, pa.int64())]
        blocks = pa.StructArray.from_arrays(fields, ["text", "part", "around"])
        columns = [*batch.columns[:3], pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), blocks)]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "host", "page", "blocks"])


def _article(blocks: Column, fixed: Column) -> Column:
    """The text blocks of the article among a page's ``blocks``, of which those at ``fixed`` recur on the host's pages.

    Recurring blocks between the page's own text, in the same kind of element, are part of it.
    """
    numbered = F.transform(blocks, lambda b, i: b.withField("at", i).withField("own", ~F.array_contains(fixed, i)))

    def kept(all_blocks: Column) -> Column:
        def within(own: Column) -> Column:
            first, last = (F.element_at(own, i)["at"] for i in (1, -1))
            return F.filter(
                all_blocks, lambda b: b["own"] | (b["at"].between(first, last) & ((b["part"] < 2) | F.array_contains(own["around"], b["around"])))
            )

        own = F.filter(all_blocks, lambda b: b["own"])
        return F.when(F.size(own) > 0, let(own, within)).otherwise(own)

    def chosen(left: Column) -> Column:
        best = F.array_min(left["part"])

        def size(some: Column) -> Column:
            return F.aggregate(some, F.lit(0), lambda n, b: n + F.length(b["text"]))

        inside = F.filter(left, lambda b: b["part"] == best)
        beside = F.filter(left, lambda b: (b["part"] > best) & (F.length(b["text"]) >= PROSE_BESIDE))
        return F.when(size(beside) > size(inside), left).otherwise(inside)["text"]

    return let(let(numbered, kept), chosen)


def extract_main_text(pages: DataFrame, least_pages: int = 10) -> DataFrame:
    """(``page_id``, ``url``, ``text``) for every row of ``pages``: the article without what surrounds it.

    First the templates of each host are deduced (see ``deduce_templates``); then each
    page's blocks are read again, and what is neither template nor menu, header, footer,
    sidebar, notice, advert, form, script, style or comment section is returned, one
    block a line: all of it in article elements, or else in main elements, or else on the page.
    If more prose stands beside such elements than text in them, they are teasers, and all is returned.
    Paragraphs that recur on a host's pages are kept where they stand between a page's own text.
    On hosts with fewer than ``least_pages`` different pages, only elements and their
    names tell what surrounds an article.

    A null or empty page has an empty text, and pages with a null address share the
    host "".  Repeated rows count once in templates and are returned as often as
    they come.  Extra columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)), F.lit("")).alias("host")
    rows = pages.select("page_id", "url", host, F.coalesce("html", F.lit("")).alias("html"))
    templates = staged(deduce_templates(rows, least_pages), "templates")
    block = "text: string, part: int, around: bigint"
    schema = f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, host string, page long, blocks array<struct<{block}>>"
    read = rows.mapInArrow(_read, schema).join(templates, ["host", "page"], "left")
    fixed = F.coalesce("places", F.array().cast("array<int>"))
    return read.select("page_id", "url", F.array_join(_article(F.col("blocks"), fixed), "\n").alias("text"))
