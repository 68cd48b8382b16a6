"""Extract the main text of web pages with templates deduced from the pages of each host.

Every page is a sequence of tokens: tags with their place in the page, and
blocks of text. Tokens of one host that occur equally often on each of its
pages form an equivalence class. A class on nearly all pages whose tokens keep
one order belongs to the template and cuts the pages into slots. The same token
can play another role in another slot, so each slot is then searched for classes
of its own, which are nested in it, until no slot has any. What pages hold in
the slots that remain is their own. Their main text is taken from there, without
menus, forms, notices and the like, and is that of the article where there is one.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents, stored

# A host with fewer pages than this has no template, as what its pages share may be content.
MIN_PAGES = 10
# Share of a host's pages that hold a template's tokens. The others may be error pages or cut short.
SUPPORT_PERCENT = 90
# Hosts whose templates a task keeps at hand.
HOSTS_AT_HAND = 100

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
HIDDEN = re.compile(r"\s(?:hidden(?=[\s=/]|$)|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.I)

# Elements whose content is not text, and elements that hold no main text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"} | RAW
# Words for such parts in a class, id or role, and words that may stand beside them: "cookie-notice" and "comment-list"
# name such a part, "has-sidebar" does not.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "contentinfo", "cookie", "cookies",
               "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
               "sharing", "sidebar", "social", "sponsored", "subscribe", "widget"}
READER_NAMES = {"comment", "comments", "discussion", "replies", "reply", "respond", "responses"}
BESIDE_NAMES = {"area", "articles", "bar", "block", "body", "bottom", "box", "container", "content", "global", "item", "left", "links",
                "list", "main", "page", "posts", "primary", "right", "secondary", "section", "site", "thread", "top", "wrap", "wrapper"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end when another of the same group begins.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """A run of text between block-level tags: its place in the page, whether that is set aside, and the text.

    A block-level tag that opens an element is a block without text.
    ``article`` says that it lies in an article and only parts around that, such as a form, set it aside.
    """

    place: str
    aside: bool
    article: bool
    text: str


# Why an element is set aside: it is not main text, or not text of the page's author at all.
ASIDE_PART, NEVER = 1, 2


def _mark(name: str, attributes: str) -> int:
    """Whether an element is set aside by its tag, its names or for being hidden."""
    names = [set(re.split(r"[^a-z]+", n)) - {""} for found in NAMES.findall(attributes) for n in "".join(found).lower().split()]
    if name in RAW or HIDDEN.search(attributes) or any(n & READER_NAMES and n <= READER_NAMES | ASIDE_NAMES | BESIDE_NAMES for n in names):
        return NEVER
    return ASIDE_PART if name in ASIDE or any(n & ASIDE_NAMES and n <= ASIDE_NAMES | BESIDE_NAMES for n in names) else 0


def blocks(page: str | None) -> list[Block]:
    """The block-level tags that open elements, and the text blocks that are not empty, in page order."""
    page = page or ""
    open_tags: list[tuple[str, int]] = []
    found, text, at = [], [], 0

    def end_block():
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            marks = [mark for _, mark in open_tags]
            inner = max((k for k, (t, _) in enumerate(open_tags) if t in ("article", "main")), default=None)
            found.append(Block("/".join(t for t, _ in open_tags if t not in INLINE), any(marks),
                               inner is not None and not any(marks[inner:]) and NEVER not in marks, joined))

    while m := TAG.search(page, at):
        text.append(page[at:m.start()])
        at = m.end()
        closing, name, attributes = m[1], (m[2] or "").lower(), m[3] or ""
        if not name:
            continue
        if name == "br":
            text.append(" ")
        if name not in INLINE:
            end_block()
        if closing:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            if depth is not None:
                del open_tags[depth:]
            continue
        if name not in INLINE:
            # Inline elements left open end with their block.
            while open_tags and (open_tags[-1][0] in INLINE or open_tags[-1][0] in CLOSED_BY.get(name, ())):
                open_tags.pop()
            found.append(Block("/".join((*(t for t, _ in open_tags), name)), False, False, ""))
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not attributes.endswith("/"):
            open_tags.append((name, _mark(name, attributes)))
    text.append(page[at:])
    end_block()
    return found


def _tokens(found: list[Block]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(f"{b.place}\n{b.text}".encode("utf-8", "surrogatepass")) - (1 << 63) for b in found]


# The tokens of the class that each slot of a template holds, numbered in their order.
Template = dict[int, dict[int, int]]
TEMPLATE = "map<long, array<long>>"
# The slot that a whole page fills.
PAGE = 0


def slots(tokens: list[int], template: Template) -> list[tuple[int, list[int]]]:
    """The innermost slots that a page fills, each with the positions of the tokens in it.

    The tokens of a slot's class cut it into further slots, one before the
    first of them and one after each. A slot after a token that comes again,
    as in a list, is filled again.
    """
    left, filled = [(PAGE, list(range(len(tokens))))], []
    while left:
        slot, inside = left.pop()
        fixed = template.get(slot)
        if not fixed:
            filled.append((slot, inside))
            continue
        inner, gap = hash((slot, PAGE)), []
        for k in inside:
            if tokens[k] in fixed:
                left.append((inner, gap))
                inner, gap = hash((slot, tokens[k])), []
            else:
                gap.append(k)
        left.append((inner, gap))
    return filled


def out_of_order(keys: list) -> list[int]:
    """Positions of the fewest keys without which the others ascend."""
    ends, ends_at, before = [], [], []
    for k, key in enumerate(keys):
        length = bisect_left(ends, key)
        before.append(ends_at[length - 1] if length else None)
        ends[length:length + 1], ends_at[length:length + 1] = [key], [k]
    ascending, k = set(), ends_at[-1] if keys else None
    while k is not None:
        ascending.add(k)
        k = before[k]
    return [k for k in range(len(keys)) if k not in ascending]


def _of_hosts(batch: pa.RecordBatch, name: str, at_hand: dict[str, Template]) -> Iterator[Template]:
    """Column ``name`` of every row, which is the same for all rows of a host."""
    for k, host in enumerate(batch.column("host").to_pylist()):
        if host not in at_hand:
            if len(at_hand) >= HOSTS_AT_HAND:
                at_hand.clear()
            at_hand[host] = {slot: {t: n for n, t in enumerate(tokens)} for slot, tokens in batch.column(name)[k].as_py() or ()}
        yield at_hand[host]


def _batch(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_pydict({name: pa.array(c, t) for (name, t), c in zip(types.items(), columns)})


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(host, _tokens(blocks(page))) for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())]
        yield _batch([row for row in rows if row[1]], host=pa.string(), tokens=pa.list_(pa.int64()))


def _without_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at_hand: dict[str, Template] = {}
    for batch in batches:
        rows = zip(batch.column("host").to_pylist(), batch.column("tokens").to_pylist(), _of_hosts(batch, "common", at_hand))
        yield _batch([(host, [t for t in tokens if t in common[PAGE]]) for host, tokens, common in rows],
                     host=pa.string(), tokens=pa.list_(pa.int64()))


def layouts(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host``, ``tokens`` and ``pages``: the token sequences of each host's pages, and how many pages share one.

    Tokens too rare for a template are left out of the sequences. Pages without
    any token, such as null and empty ones, do not count, nor do hosts with
    fewer than ``min_pages`` others.
    """
    read = stored(pages.mapInArrow(_sequences, "host string, tokens array<long>"))
    # Without a token, the number of the host's pages.
    support = stored(read.select("host", F.explode(F.array_append(F.array_distinct("tokens"), F.lit(None).cast("long"))).alias("token"))
                     .groupBy("host", "token").agg(F.count("*").alias("pages")).filter(100 * F.col("pages") >= SUPPORT_PERCENT * min_pages))
    sizes = support.filter(F.col("token").isNull() & (F.col("pages") >= min_pages)).select("host", F.col("pages").alias("all_pages"))
    common = stored(support.filter("token is not null").join(sizes, "host").filter(100 * F.col("pages") >= SUPPORT_PERCENT * F.col("all_pages"))
                    .groupBy("host").agg(F.create_map(F.lit(PAGE).cast("long"), F.collect_list("token")).alias("common")))
    return read.join(common, "host").mapInArrow(_without_rare, "host string, tokens array<long>") \
        .groupBy("host", "tokens").agg(F.count("*").alias("pages"))


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs in each filled slot, and, without a token, how often each slot is filled."""
    at_hand: dict[str, Template] = {}
    for batch in batches:
        rows = []
        for host, tokens, pages, template in zip(*(batch.column(n).to_pylist() for n in ("host", "tokens", "pages")),
                                                 _of_hosts(batch, "template", at_hand)):
            filled, page = slots(tokens, template), hash(tuple(tokens))
            rows += [(host, slot, None, n * pages, None, None, None, None) for slot, n in Counter(slot for slot, _ in filled).items()]
            for number, (slot, inside) in enumerate(filled):
                first = {tokens[k]: k for k in reversed(inside)}
                rows += [(host, slot, token, pages, n, hash((page, number, n)), hash((page, number)), first[token])
                         for token, n in Counter(tokens[k] for k in inside).items()]
        yield _batch(rows, host=pa.string(), slot=pa.int64(), token=pa.int64(), pages=pa.int64(), n=pa.int64(), mark=pa.int64(),
                     filling=pa.int64(), place=pa.int64())


def _classes(filled: DataFrame) -> DataFrame:
    """``host``, ``slot`` and ``tokens``: the largest class of every slot that has one, in the order of one page.

    A token's occurrence vector (how often it occurs each time that the slot is
    filled) is summed up by a mark, so tokens with one mark form a class.
    Classes that occur once come before those that repeat, as they may give
    the repeated tokens different roles.
    """
    vectors = filled.mapInArrow(_occurrences, "host string, slot long, token long, pages long, n long, mark long, filling long, place long") \
        .groupBy("host", "slot", "token").agg(F.sum("pages").alias("pages"), F.max("n").alias("n"), F.bit_xor("mark").alias("mark"),
                                              F.min(F.struct("filling", "place")).alias("first"))
    fillings = F.max(F.when(F.col("token").isNull(), F.col("pages"))).over(Window.partitionBy("host", "slot"))
    return vectors.withColumn("fillings", fillings).filter("token is not null").filter(100 * F.col("pages") >= SUPPORT_PERCENT * F.col("fillings")) \
        .groupBy("host", "slot", "mark").agg(F.max("n").alias("n"), F.count("*").alias("size"), F.max("pages").alias("pages"),
                                             F.array_sort(F.collect_list(F.struct("first", "token"))).alias("members")) \
        .groupBy("host", "slot").agg(F.max_by("members.token", F.struct(F.col("n") == 1, "size", "pages", "mark")).alias("tokens"))


def _astray(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens that leave the order of their class, which starts anew each time that its tokens come again."""
    templates_at_hand: dict[str, Template] = {}
    classes_at_hand: dict[str, Template] = {}
    for batch in batches:
        rows = []
        for host, tokens, pages, template, classes in zip(*(batch.column(n).to_pylist() for n in ("host", "tokens", "pages")),
                                                          _of_hosts(batch, "template", templates_at_hand),
                                                          _of_hosts(batch, "classes", classes_at_hand)):
            for slot, inside in slots(tokens, template):
                order, times, keys = classes.get(slot, {}), Counter(), []
                members = [tokens[k] for k in inside if tokens[k] in order]
                for token in members:
                    keys.append((times[token], order[token]))
                    times[token] += 1
                rows += [(host, slot, members[k], pages) for k in out_of_order(keys)]
        yield _batch(rows, host=pa.string(), slot=pa.int64(), token=pa.int64(), pages=pa.int64())


def _by_host(classes: DataFrame, name: str) -> DataFrame:
    return classes.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("slot", "tokens"))).alias(name))


def _in_order(filled: DataFrame, classes: DataFrame) -> DataFrame:
    """``classes`` without the tokens that change places on some page; if all do, the steadiest remains."""
    astray = filled.join(_by_host(classes, "classes"), "host").mapInArrow(_astray, "host string, slot long, token long, pages long") \
        .groupBy("host", "slot", "token").agg(F.sum("pages").alias("astray"))
    members = classes.select("host", "slot", F.posexplode("tokens").alias("place", "token")).join(astray, ["host", "slot", "token"], "left") \
        .select("host", "slot", "token", F.struct(F.coalesce("astray", F.lit(0)).alias("astray"), "place").alias("rank"))
    return members.withColumn("steadiest", F.min("rank").over(Window.partitionBy("host", "slot"))) \
        .filter((F.col("rank.astray") == 0) | (F.col("rank") == F.col("steadiest"))) \
        .groupBy("host", "slot").agg(F.array_sort(F.collect_list(F.struct("rank", "token"))).alias("members")) \
        .select("host", "slot", F.col("members.token").alias("tokens"))


def templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host`` and ``template``: the nested classes of the host's tokens, each by the slot that it lies in.

    ``pages`` has ``host`` and ``html``. Hosts with fewer than ``min_pages``
    pages that are not empty have no template. A template is hardly longer than
    the mean page of its host.
    """
    seen = stored(layouts(pages, min_pages))
    filled, found = seen.withColumn("template", F.lit(None).cast(TEMPLATE)), None
    while True:
        classes = stored(_classes(filled))
        if found and classes.isEmpty():
            return _by_host(found, "template")
        new = stored(_in_order(filled, classes))
        found = found.unionByName(new) if found else new
        # A template without a new class is complete.
        filled = seen.join(_by_host(found, "template").join(new, "host", "left_semi"), "host")


def _content(found: list[Block]) -> list[Block]:
    """The text blocks that are not set aside: those of articles, if there are any."""
    content = [b for b in found if b.text and not b.aside]
    return [b for b in content if b.article] or [b for b in found if b.text and b.article] or content


def main_text(page: str | None, template: Template | None = None) -> str:
    """Text of the blocks that hold content, one paragraph each.

    They are taken from the slots of ``template``. If those hold no content, as
    when all pages of a host are copies, they are taken from the whole page.
    """
    found = blocks(page)
    own = sorted(k for _, inside in slots(_tokens(found), template) for k in inside) if template else range(len(found))
    return "\n\n".join(b.text for b in _content([found[k] for k in own]) or _content(found))


def extract(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``.

    ``pages`` has those columns and ``html``; others are ignored. A null or empty
    page gives an empty text. Pages without a URL share no template. Repeated
    rows all stay and count as pages of their own.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"))
    known = stored(templates(pages.filter("host is not null").select("host", "html"), min_pages))
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.join(known, "host", "left").select("page_id", "url", "html", "host", "template").mapInArrow(_extract, schema)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at_hand: dict[str, Template] = {}
    for batch in batches:
        texts = [main_text(page, template) for page, template in zip(batch.column("html").to_pylist(), _of_hosts(batch, "template", at_hand))]
        yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length."""
    return extract(documents(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
