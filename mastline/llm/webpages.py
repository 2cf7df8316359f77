"""Extracts the main text of web pages with wrappers inferred from the pages of each host.

A page is read as a stream of blocks: the open elements around a run of text, and the text.
The streams of one host are aligned step by step into one expression without alternatives, its
wrapper. Blocks that follow each other alike become a repeated group, blocks that some pages
lack become optional, and texts that differ become slots. What stays the same on most pages is
the site's own text, not the article's. Elements that announce themselves as menus, adverts and
the like are left out, and an article element, where there is one, bounds the text.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.operators.common import bounded_broadcast
from mastline.session import work_root
from mastline.sources.store import persist
from mastline.sources.tables import table_path

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([\w:-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't markup.
RAW = frozenset("script style textarea title xmp noembed noframes".split())
# Elements that never hold article text.
OUTSIDE = frozenset("""aside audio button canvas dialog footer form head iframe menu nav noscript object select svg template
video""".split()) | RAW
# Elements that end when another of their kind (or of the named kinds) starts.
SIBLINGS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th")}
# Words in class, id and role that announce something else than the article.
OTHER_PARTS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
consent gdpr notice notices alert popup modal overlay sidebar widget widgets menu nav navbar navigation breadcrumb breadcrumbs
masthead topbar footer comment comments respond replies disqus login signin signup subscribe subscription newsletter search
share sharing social related recommended recommendations pagination pager copyright contentinfo complementary""".split())
# Those that hold for an article too: it isn't the page's own.
OTHER_ARTICLES = frozenset("comment comments related recommended sponsored".split())
# Words that say where or how such a part is shown. A name with any other word, such as "related-work", is the article's.
PLACES = frozenset("""area bar block body bottom box btn button buttons container content global group header icons inner item items left
link links list main mobile module outer page panel post primary right row secondary section site slot small text title top unit
wrap wrapper""".split())
# First words of names that tell what else a page or layout has, such as "with-sidebar".
LAYOUT = frozenset("has with without no".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Pages that must agree on a text before it counts as the site's own, and their share of the host.
FEWEST_PAGES = 5
LONGEST_GROUP = 4  # blocks in a repeated group
TEXTS = 256  # frequent texts remembered for each step
ROUNDING = 0.01  # of sums of fractions of pages
PARTS = 64  # wrappers of one host are merged in so many parts, then once more


class Block(NamedTuple):
    path: str
    text: str
    linked: int  # characters inside links
    main: bool  # inside an article or main element
    outside: bool  # inside a menu, an advert or the like


class Element(NamedTuple):
    tag: str
    name: str  # with its classes
    article: tuple[int, ...] | None  # parts around the innermost article, itself included
    is_main: bool  # that one is a main element, not an article
    outside: bool  # in an element that never holds article text, or hidden
    parts: tuple[int, ...]  # elements around it named as other parts; negative for other articles


NOWHERE = Element("", "", None, False, False, ())


def _marks(tag: str, attributes: str) -> tuple[str, bool, bool, int]:
    """Name of an element with its classes, whether it is an article, whether it never shows
    article text, and whether its names announce another part (1) or other articles (-1)."""
    found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
    classes = found.get("class", "").split()
    # Sites make the ids of headings and paragraphs from their words.
    own = [] if tag in HEADINGS or tag == "p" else found.get("id", "").split()
    names = [[w.lower() for w in NAME_PART.findall(n) if len(w) > 1] for n in (*classes, *own, *found.get("role", "").split())]
    words = {w for name in names if name and name[0] not in LAYOUT and OTHER_PARTS.union(PLACES).issuperset(name) for w in name}
    main = tag in ("article", "main") or found.get("role") in ("main", "article") or "articlebody" in found.get("itemprop", "").lower()
    hidden = bool(attributes) and ("hidden" in found or "hidden" in ATTRIBUTE.sub(" ", attributes).lower().replace("/", " ").split()
                                   or "hidden" in classes or re.search(r"display\s*:\s*none", found.get("style", ""), re.I) is not None)
    whole = tag in ("html", "body")
    part = 0 if whole else -1 if words & OTHER_ARTICLES else 1 if words & OTHER_PARTS and not main else 0
    # Names that number the pages' elements are one name.
    return ".".join([tag, *sorted({re.sub(r"\d+", "", c.lower()) for c in classes})]), main, tag in OUTSIDE or hidden and not whole, part


def blocks(page: str) -> Iterator[Block]:
    """All blocks of text of a page, in page order, with character references decoded.

    Elements whose names announce another part are outside, unless the page's article is only
    found in them: then they are its layout. If the page has more text elsewhere, such an
    article counts as ordinary text.
    """
    found = list(_parsed(page))
    layout: set[int] = set()
    inside = 0
    for is_main in (True, False):
        sizes: dict[tuple[int, ...], int] = {}
        for _, text, _, e in found:
            if e.article is not None and e.is_main == is_main and not e.outside and e.parts == e.article and min(e.parts, default=0) >= 0:
                sizes[e.parts] = sizes.get(e.parts, 0) + len(text)
        if sizes and () not in sizes:
            best = max(sizes, key=sizes.__getitem__)
            layout.update(best)
            inside += sizes[best]
    elsewhere = sum(len(text) - linked for _, text, linked, e in found if e.article is None and not e.outside and not e.parts) if layout else 0
    for path, text, linked, e in found:
        outside = e.outside or not layout.issuperset(e.parts)
        main = e.article is not None and not outside and (not e.article or inside >= elsewhere)
        yield Block(path, text, linked, main, outside)


def _parsed(page: str) -> Iterator[tuple[str, str, int, Element]]:
    """Path, text, linked characters and innermost element of every block."""
    stack: list[Element] = []
    parts: list[str] = []
    linked, in_link, at, named = 0, False, 0, 0

    def ended() -> Iterator[tuple[str, str, int, Element]]:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield "/".join(s.name for s in stack), text, linked, stack[-1] if stack else NOWHERE
        parts.clear()
        linked = 0

    while at < len(page):
        mark = MARKUP.search(page, at)
        text = page[at:mark.start()] if mark else page[at:]
        if text:
            parts.append(text)
            linked += len(text.strip()) if in_link else 0
        if not mark:
            break
        at = mark.end()
        closing, tag, attributes = mark[1], (mark[2] or "").lower(), mark[3] or ""
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS or tag in OUTSIDE or not closing and re.search(r"(?i)hidden|class|role|style", attributes) and tag not in VOID \
                or closing and any(s[0] == tag for s in stack):
            is_block = tag in BLOCKS or tag in OUTSIDE
            if is_block:
                yield from ended()
            if closing:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if depth is not None:
                    if not is_block:
                        yield from ended()
                    del stack[depth:]
            elif tag != "hr":
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in SIBLINGS.get(tag, ()) or stack[i][0] == "p" and is_block:
                        del stack[i:]
                        break
                    if stack[i][0] in BLOCKS and stack[i][0] not in ("p",):
                        break
                name, main, outside, part = _marks(tag, attributes)
                up = stack[-1] if stack else NOWHERE
                if not is_block and not outside and not part:
                    continue
                if not is_block:
                    yield from ended()
                if tag == "header":  # an article's own header holds its title; a page's doesn't
                    outside, part = up.article is None, 0
                named += 1
                around = (*up.parts, part * named) if part else up.parts
                stack.append(Element(tag, name, around if main else up.article, tag != "article" if main else up.is_main,
                                     outside or up.outside, around))
    yield from ended()


class Slot(NamedTuple):
    """A step of a wrapper: where it lies, the pages that have it, whether it repeats, the
    checksum of its text if that is the same everywhere (else None), the pages that have each of
    its most frequent texts, and by how much these counts, or those of other texts, may fall short."""

    path: str
    pages: float
    repeated: bool
    text: int | None
    seen: dict[int, float] = {}
    lost: float = 0


def add_counts(a: dict[int, float], b: dict[int, float]) -> tuple[dict[int, float], float]:
    """Sum of both. Beyond 2 * TEXTS texts, all counts are lowered alike until TEXTS are left at most;
    the second value tells by how much."""
    out = dict(a)
    for text, n in b.items():
        out[text] = out.get(text, 0) + n
    if len(out) <= 2 * TEXTS:
        return out, 0
    least = sorted(out.values(), reverse=True)[TEXTS]
    return {text: n - least for text, n in out.items() if n > least}, least


def together(x: Slot, y: Slot, pages: float, repeated: bool) -> Slot:
    """One step for two that lie at the same path."""
    seen, lowered = add_counts(x.seen, y.seen)
    return Slot(x.path, pages, repeated, x.text if x.text == y.text else None, seen, x.lost + y.lost + lowered)


def fold(steps: list[Slot]) -> list[Slot]:
    """Turn groups of steps that follow each other alike into one repeated group."""
    for size in range(1, LONGEST_GROUP + 1):
        out: list[Slot] = []
        for step in steps:
            out.append(step)
            a, b = out[-2 * size:-size], out[-size:]
            if len(a) == size and all(x.path == y.path for x, y in zip(a, b)):
                out[-2 * size:] = [together(x, y, max(x.pages, y.pages), True) for x, y in zip(a, b)]
        steps = out
    return steps


def align(a: list[Slot], b: list[Slot]) -> list[Slot]:
    """The smallest wrapper found that matches all pages of both: steps of one alone are optional."""
    if not a or not b:
        return a or b
    out: list[Slot] = []
    for kind, i, j, k, m in SequenceMatcher(None, [s.path for s in a], [s.path for s in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [together(x, y, x.pages + y.pages, x.repeated or y.repeated) for x, y in zip(a[i:j], b[k:m])]
        else:
            out += a[i:j] + b[k:m]
    return fold(out)


def _checksum(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())


def page_wrapper(page: str, weight: float = 1) -> list[Slot]:
    """The wrapper of one page, which counts as ``weight`` pages. Each text counts once at its path."""
    steps, known = [], set()
    for b in blocks(page):
        if not b.outside:
            text = _checksum(b.text)
            steps.append(Slot(b.path, weight, False, text, {} if (b.path, text) in known else {text: weight}))
            known.add((b.path, text))
    return fold(steps)


def read_steps(wrapper: str | None) -> list[Slot]:
    return [Slot(*s, {int(text): n for text, n in seen.items()}, lost) for *s, seen, lost in json.loads(wrapper or "[]")]


_WRAPPERS = "host string, pages double, wrapper string"
_TEXTS = pa.schema({"host": pa.string(), "pages": pa.float64(), "path": pa.string(), "text": pa.int64(), "weight": pa.float64()})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host, pages and wrapper (JSON) of every host, from all its distinct pages (host, html).

    A page stored n times counts as a n-th each time, so copies needn't be brought together.

    Each task aligns the pages it reads, and the few wrappers this leaves are merged in parts,
    so no task gathers the pages of a host. Wrappers remember frequent texts only. Where that leaves
    open whether most pages have a text, the texts at its path are counted one by one.
    """
    def merged(rows: Iterator[tuple[str | None, float, list[Slot]]]) -> pa.Table:
        known: dict[str | None, tuple[float, list[Slot]]] = {}
        for host, n, wrapper in rows:
            before = known.get(host, (0, []))
            known[host] = (before[0] + n, align(before[1], wrapper))
        return pa.table({"host": pa.array(known, pa.string()), "pages": pa.array([n for n, _ in known.values()], pa.float64()),
                         "wrapper": pa.array([json.dumps(w) for _, w in known.values()], pa.string())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from merged((h.as_py(), w.as_py(), page_wrapper(p.as_py() or "", w.as_py())) for h, p, w in zip(*batch.columns)).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        return merged((h, n, read_steps(w)) for h, n, w in zip(*(table[c].to_pylist() for c in ("host", "pages", "wrapper"))))

    @F.arrow_udf("array<string>")
    def unsure(wrapper: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array([unsure_paths(w.as_py(), k.as_py()) for w, k in zip(wrapper, n)], pa.list_(pa.string()))

    def texts_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, n, path, text, w) for h, page, w, n, paths in zip(*(c.to_pylist() for c in batch.columns))
                    for path, text in {(b.path, _checksum(b.text)) for b in blocks(page or "") if not b.outside and b.path in paths}]
            yield pa.RecordBatch.from_pylist([dict(zip(_TEXTS.names, r)) for r in rows], _TEXTS)

    @F.arrow_udf("string")
    def settled(wrapper: pa.Array, n: pa.Array, counted: pa.Array) -> pa.Array:
        return pa.array([settle(w.as_py(), k.as_py(), c.as_py()) for w, k, c in zip(wrapper, n, counted)], pa.string())

    work = work_root(pages.sparkSession, "wrappers")
    pages = pages.select("host", "html", F.xxhash64("host", "html", F.length("html")).alias("page"))
    copies = persist(pages.groupBy("page").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), f"{work}/copies")
    weighted = pages.join(bounded_broadcast(copies), "page", "left").select("host", "html", (1 / F.coalesce("n", F.lit(1))).alias("weight"))
    found = weighted.mapInArrow(read, _WRAPPERS)
    for part in (F.pmod(F.xxhash64("wrapper"), F.lit(PARTS)), F.lit(0)):
        found = found.withColumn("part", part).groupBy("host", "part").applyInArrow(merge_part(merge), _WRAPPERS)
    found = persist(found, f"{work}/found")
    open_paths = persist(found.select("host", "pages", unsure("wrapper", "pages").alias("paths")).where(F.size("paths") > 0), f"{work}/open")
    if open_paths.isEmpty():
        counted = found.withColumn("counted", F.lit(None).cast("array<struct<path: string, text: long>>"))
    else:
        texts = (weighted.join(bounded_broadcast(open_paths, size=F.octet_length(F.array_join("paths", ","))), "host")
                 .mapInArrow(texts_at, "host string, pages double, path string, text long, weight double")
                 .groupBy("host", "pages", "path", "text").agg(F.sum("weight").alias("n"))
                 .where(F.col("n") > F.greatest(F.lit(FEWEST_PAGES), F.col("pages") / 2) - ROUNDING)
                 .groupBy("host").agg(F.collect_list(F.struct("path", "text")).alias("counted")))
        counted = found.join(texts, "host", "left")
    return counted.select("host", "pages", settled("wrapper", "pages", "counted").alias("wrapper"))


def merge_part(merge):
    """``merge`` for the columns it knows; the grouping column is left out."""
    return lambda table: merge(table.select(["host", "pages", "wrapper"]))


def text_counts(steps: list[Slot]) -> tuple[dict[tuple[str, int], float], dict[str, float]]:
    """Pages that have each text at a path, in whatever steps, and by how much the counts of a path may fall short."""
    counts: dict[tuple[str, int], float] = {}
    lost: dict[str, float] = {}
    for step in steps:
        lost[step.path] = lost.get(step.path, 0) + step.lost
        for text, n in step.seen.items():
            counts[step.path, text] = counts.get((step.path, text), 0) + n
    return counts, lost


def most_pages(pages: float | None) -> float:
    """A text on more pages than this is the site's own."""
    return max(FEWEST_PAGES, (pages or 0) / 2) - ROUNDING


def unsure_paths(wrapper: str, pages: float) -> list[str]:
    """Paths with texts that may or may not be on most pages."""
    (counts, lost), limit = text_counts(read_steps(wrapper)), most_pages(pages)
    return sorted({path for path, n in lost.items() if n > limit}
                  | {path for (path, _), n in counts.items() if n <= limit < n + lost[path]})


def settle(wrapper: str, pages: float, counted: list[dict] | None) -> str:
    """A finished wrapper, whose steps know the site's own texts only. ``counted`` holds those of unsure paths."""
    steps = read_steps(wrapper)
    own = {k for k, n in text_counts(steps)[0].items() if n > most_pages(pages)} | {(c["path"], c["text"]) for c in counted or ()}
    at: dict[str, dict[int, float]] = {}
    for path, text in own:
        at.setdefault(path, {})[text] = pages
    return json.dumps([s._replace(seen=at.get(s.path, {}), lost=0) for s in steps])


@lru_cache(maxsize=4096)
def site_texts(wrapper: str | None) -> frozenset[tuple[str, int]]:
    """Paths and texts that most pages of their host have, by a finished wrapper."""
    return frozenset((step.path, text) for step in read_steps(wrapper) for text in step.seen)


def main_text(page: str | None, wrapper: str | None) -> str:
    """Text of a page's article, one line for each block.

    Without an article element, it's every block outside of menus and the like that doesn't
    consist of links, once the site's own texts are taken out. An article keeps all its text.
    """
    found = [b for b in blocks(page or "") if not b.outside]
    kept = [b for b in found if b.main]
    if not kept:
        own = site_texts(wrapper)
        kept = [b for b in found if b.linked * 2 <= len(b.text) and (b.path, _checksum(b.text)) not in own]
    return "\n".join(b.text for b in kept)


def extract_pages(pages: DataFrame, url: str = "url", markup: str = "html") -> DataFrame:
    """Append text, the main text of every page, and n_chars, its number of characters.

    Null or empty markup gives an empty text. Pages without a host share one wrapper. Existing
    columns with these names are replaced.
    """
    pages = pages.drop("text", "n_chars")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\w+://([^/:?#]+)", 1))
    wrappers = persist(infer_wrappers(pages.select(host.alias("host"), F.col(markup).alias("html"))),
                       work_root(pages.sparkSession, "wrappers"))
    known = bounded_broadcast(wrappers.select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper")), size=F.octet_length("_wrapper"))

    @F.arrow_udf("string")
    def extract(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), w.as_py()) for p, w in zip(html, wrapper)], pa.string())

    return (pages.withColumn("_at", host).join(known, F.col("_at") == F.col("_host"), "left")
            .withColumn("text", extract(markup, "_wrapper"))
            .select(*pages.columns, "text", F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", "text", "n_chars")
