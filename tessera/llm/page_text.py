"""Main text of web pages, with site templates removed.

A page is cut into blocks of text.  Every block knows the container elements
that hold it, and every container has a hash of its source (white space folded).
Spark counts, for each host, the pages on which a container recurs; one found on
at least ``min_pages`` pages and ``min_share`` of the host's pages belongs to the
site's template, and its blocks go: menus, footers, adverts, notices.  ``enough_pages``
are enough on any host, so that a large one loses the templates of its sections too.  Pages with
the same article count once, so a copied page does not turn into a template.

What a small site shows too rarely to count is told by its element or class
(``nav``, ``footer``, ``class="comments"`` ...).  A class is a weaker sign, as layouts
are named for their parts too (``class="content has-sidebar"``): it says nothing of an
``article`` or ``main`` inside, nor of an element with more than half of the page's
text.  Inside an article only a whole name counts (``class="comments"``, not
``class="menu-review"``), and never that of a paragraph or another element of running
text.  Blocks marked as not shown (``hidden``, ``display:none``) go too.  Of what remains, the blocks in
``article`` or ``main`` are the main text, or all of them where a page has
neither.  Paragraphs, headings, list items and the article itself are never
taken for templates: texts may repeat a passage rightly.

Pages are parsed once; only hashes are counted and joined.  Broken markup is
read like a browser reads it: unclosed elements end with their parent, a cut tag
at the end is dropped.

NULL pages count as empty; the text of a page without any is "".  Rows are pages:
a repeated row is returned again.  Pages with a NULL url form one host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head script style noscript template svg iframe object select textarea button title".split())
#: Elements of a site's frame.
FRAME = frozenset("nav footer aside form dialog menu".split())
#: Elements that continue the block they stand in.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that hold running text and may repeat across pages without being a template.
PROSE = frozenset(
    "html body article main p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr tbody caption figcaption".split()
)
#: Elements that end when the next of their kind begins.
ITEMS = frozenset("li dt dd td th tr option".split())
#: Words in a class or id that mark frames, notices, adverts and reader comments.
FRAME_CLASS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Whole names of frames that stand inside articles.  A longer name, such as ``share-price``, may be the article's own matter.
INNER_CLASS = re.compile(
    r"(?:^|\s)(?:(?:article|page|post|reader|site|user)[_-])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|menu|nav|navigation|newsletter|notice|popup"
    r"|promo|related|share|sharing|sidebar|social|sponsored|subscribe)"
    r"(?:[_-](?:area|bar|block|box|buttons?|container|form|icons?|links?|list|section|slot|thread|unit|widget|wrapper))?(?:$|\s)",
    re.IGNORECASE,
)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_UNSEEN = re.compile(r"(?:^|\s)hidden(?:[\s=/>]|$)", re.IGNORECASE)
_NO_DISPLAY = re.compile(r"\bstyle\s*=\s*[\"']?[^\"'>]*\bdisplay\s*:\s*none", re.IGNORECASE)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?:>|\Z)|[^>]*+(?:>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HOST = re.compile(r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", re.IGNORECASE)


@dataclass
class _Element:
    tag: str
    start: int
    container: int | None
    frame: bool
    main: bool
    #: Number among the elements whose class or id names a frame.
    named: int | None


@dataclass
class Page:
    """Blocks of text with the containers around them, and the hash of each container."""

    texts: list[str] = field(default_factory=list)
    containers: list[list[int]] = field(default_factory=list)
    frame: list[bool] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)
    hashes: list[int] = field(default_factory=list)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(text.split())) - (1 << 63)


def _unseen(attributes: str) -> bool:
    """Whether an element is marked as not shown."""
    lower = attributes.lower()
    return "hidden" in lower and bool(_UNSEEN.search(_QUOTED.sub("", lower))) or "display" in lower and bool(_NO_DISPLAY.search(lower))


def parse(source: str) -> Page:
    """Cut a page into blocks."""
    page, open_, text, at = Page(), [], [], 0
    named: list[list[int]] = []  # for each block, the elements around it that are named as frames
    sizes: list[int] = []  # text in each of these elements

    def end_block() -> None:
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            page.texts.append(block)
            page.containers.append([e.container for e in open_ if e.container is not None])
            page.frame.append(any(e.frame for e in open_))
            page.main.append(any(e.main for e in open_))
            around: list[int] = []
            for e in open_:
                if e.main and e.named is None:
                    around.clear()
                elif e.named is not None:
                    around.append(e.named)
            named.append(around)
            if not page.frame[-1]:
                for i in around:
                    sizes[i] += len(block)

    def close(depth: int, end: int) -> None:
        while len(open_) > depth:
            element = open_.pop()
            if element.container is not None:
                page.hashes[element.container] = _hash(source[element.start : end])

    def add(piece: str) -> None:
        text.append(html.unescape(piece) if "&" in piece else piece)

    while token := _TOKEN.search(source, at):
        add(source[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in ("br", "hr"):
            text.append(" ")
        if tag in VOID:
            continue
        if tag in HIDDEN:
            if not token["end"]:
                last = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(source, at)
                at = last.end() if last else len(source)
            continue
        if tag not in INLINE:
            end_block()
            if token["end"]:
                depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i].tag == tag), None)
                if depth is not None:
                    close(depth, at)
                continue
            if open_ and (open_[-1].tag == "p" or open_[-1].tag == tag and tag in ITEMS):
                close(len(open_) - 1, token.start())  # a new block ends a paragraph, a new item the one before
            names = " ".join("".join(m) for m in _NAMES.findall(token["attributes"]))
            container = None
            if tag not in PROSE:
                container = len(page.hashes)
                page.hashes.append(0)
            main = tag in ("article", "main")
            inside = main or any(e.main for e in open_)
            frame = tag in FRAME or tag == "header" and not inside or _unseen(token["attributes"])
            number = None
            if inside and not main:
                telling = tag not in PROSE and INNER_CLASS.search(names)
            else:
                # An article named as a frame, such as a reader's comment, does not stand out from the frame around it.
                telling = FRAME_CLASS.search(names) and (not main or any(e.named is not None for e in open_))
            if telling and tag not in ("html", "body"):
                number = len(sizes)
                sizes.append(0)
            open_.append(_Element(tag, token.start(), container, frame, main, number))
    add(source[at:])
    end_block()
    close(0, len(source))
    half = sum(len(t) for t, frame in zip(page.texts, page.frame, strict=True) if not frame) / 2
    page.frame = [frame or any(sizes[i] <= half for i in around) for frame, around in zip(page.frame, named, strict=True)]
    return page


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct([("text", pa.string()), ("containers", pa.list_(pa.int64())), ("main", pa.bool_())])
    for batch in batches:
        hosts, articles, containers, blocks = [], [], [], []
        for url, source in zip(batch["url"], batch["html"], strict=True):
            page = parse(source.as_py() or "")
            host = _HOST.match(url.as_py() or "")
            hosts.append(host[1].lower() if host else "")
            articles.append(_hash(" ".join(t for t, main in zip(page.texts, page.main, strict=True) if main) or source.as_py() or ""))
            blocks.append([
                {"text": t, "containers": [page.hashes[c] for c in cs], "main": m}
                for t, cs, f, m in zip(page.texts, page.containers, page.frame, page.main, strict=True) if not f
            ])
            containers.append(list(dict.fromkeys(page.hashes)))
        yield pa.RecordBatch.from_pydict({
            "page_id": batch["page_id"], "url": batch["url"], "host": pa.array(hosts, pa.string()),
            "article": pa.array(articles, pa.int64()), "containers": pa.array(containers, pa.list_(pa.int64())),
            "blocks": pa.array(blocks, pa.list_(block)),
        })


def extract_text(pages: DataFrame, *, min_pages: int = 5, min_share: float = 0.01, enough_pages: int = 20) -> DataFrame:
    """page_id, url, main text and its length in code points, for every page."""
    kind = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    schema = (
        f"page_id {kind['page_id']}, url {kind['url']}, host string, article bigint, "
        "containers array<bigint>, blocks array<struct<text:string,containers:array<bigint>,main:boolean>>"
    )
    parsed = checkpointed(
        pages.select("page_id", "url", "html").mapInArrow(_parse_pages, schema).withColumn("row", F.monotonically_increasing_id())
    )
    containers = parsed.select(
        "row", "host", "article", F.explode("containers").alias("container")
    )
    sizes = parsed.select("host", "article").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("of"))
    template = (
        containers.select("host", "container", "article").distinct()
        .groupBy("host", "container").agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= min_pages)
        .join(sizes, "host").where(F.col("pages") >= F.least(min_share * F.col("of"), F.lit(enough_pages)))
        .select("host", "container")
    )
    removed = containers.join(template, ["host", "container"]).groupBy("row").agg(F.collect_list("container").alias("removed"))
    own = F.filter(
        "blocks",
        lambda b: ~F.coalesce(F.arrays_overlap(b["containers"], F.col("removed")), F.lit(False)),
    )
    # Only pages whose text stands in some container are joined, so other texts are not shuffled.
    held = F.exists("blocks", lambda b: F.size(b["containers"]) > 0)
    rest = parsed.where(~held).select("page_id", "url", F.col("blocks").alias("own")).unionByName(
        parsed.where(held).join(removed, "row", "left").select("page_id", "url", own.alias("own"))
    )
    main = F.when(F.exists("own", lambda b: b["main"]), F.filter("own", lambda b: b["main"])).otherwise(F.col("own"))
    text = F.array_join(F.transform(main, lambda b: b["text"]), " ")
    return rest.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
