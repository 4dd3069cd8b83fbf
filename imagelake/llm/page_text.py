"""Main text of web pages, with the parts that a site repeats on its pages removed.

Every element outside of running text is hashed with all it contains, from the
hashes of the elements in it. Spark counts on how many pages of a host, with
different articles, each hash occurs; elements that recur on several are the
site's template and are deleted. Menus, footers, forms, adverts, comments and the
like often differ from page to page, so elements whose name or class says that
they are one go even if they do not recur. Everything else stays, in page order.
"""

from __future__ import annotations

import hashlib
import html as markup
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imagelake.llm.tables import keep, read_pages

#: An element is part of the template if it recurs on this many different pages of its host.
LEAST_PAGES = 5
#: Running text of fewer characters recurs by chance, so it goes only with an element around it.
SHORT = 60
#: Parts that a recurring element's pages are dealt into, so that a menu on all pages of a large host is not one task's work.
DEALT = 16

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+(?:>|\Z)""", re.S
)
_RAW = {n: re.compile(rf"</{n}\b[^>]*+(?:>|\Z)|\Z", re.I) for n in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
_HINT = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tr ul".split()
)
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt pre blockquote figcaption tr".split())
_BOXES = frozenset("div section table ul ol dl figure header details center fieldset".split())
_DROPPED = frozenset("head nav footer aside form button select menu dialog svg canvas object audio video".split())
_INLINE = frozenset("a abbr b cite code em font i label mark q s small span strong sub sup time u".split())
#: Classes, ids and roles that name a part with articles of its own, such as one for each comment.
_REPLIES = frozenset(
    "comment comments comment-list commentlist comments-area comments-section reply replies disqus disqus_thread respond "
    "related related-posts related-articles recommended".split()
)
#: Classes, ids and roles that name a part other than the article.
_PARTS = _REPLIES | frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside complementary contentinfo cookie cookies consent notice notification alert popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social pagination pager search widget toolbar skip "
    "site-header site-footer page-header page-footer site-navigation main-navigation main-nav nav-menu main-menu widget-area "
    "cookie-banner cookie-notice cookie-consent share-buttons social-share social-links newsletter-signup search-form skip-link ad-container".split()
)


class _Element:
    __slots__ = ("name", "dropped", "inside", "hints", "holds", "block", "seen", "chars", "digest")

    def __init__(self, name: str, dropped: bool, inside: bool, hints: frozenset[str], block: int, seen: int, chars: int, tag: str) -> None:
        self.name, self.dropped, self.inside = name, dropped, inside
        self.hints, self.holds, self.block, self.seen, self.chars = hints, False, block, seen, chars
        self.digest = hashlib.blake2b(tag.encode(), digest_size=8)


def _hints(name: str, more: str, inside: bool) -> tuple[frozenset[str], bool]:
    """Which whole classes, roles and id of a tag name a part other than the article, and whether its role is main.

    Ids of running text, and all ids inside an article, are often made from
    headings and say nothing; a header inside an article holds its title.
    """
    words: set[str] = set()
    main = False
    for kind, *values in _HINT.findall(more):
        value = "".join(values).lower()
        if kind.lower() == "id" and (inside or name in _PROSE):
            continue
        words.update(value.split())
        main = main or (kind.lower() == "role" and value.strip() == "main")
    if inside:
        words -= {"header", "page-header"}
    return _PARTS & words, main


def _number(digest: bytes) -> int:
    return int.from_bytes(digest, "little", signed=True)


def read_page(html: str, template: frozenset[int] = frozenset()) -> tuple[str, set[int], int]:
    """``(main text, elements that may be template, hash of the article)`` of one page.

    The elements are hashes, those of parts that go by their name among them. The
    text is all that is neither template nor named as another part. Running
    text inside an article is never template, however often it recurs, and no
    class takes words out of the middle of a paragraph. The
    article is told by its two longest blocks, which stay the same where a
    site shows it at several addresses with other parts around it.
    """
    stack: list[_Element] = []
    blocks: list[tuple[str, bool]] = []  # text, and whether it is inside an article or main part
    pending: list[str] = []
    found: list[int] = []
    unsure: list[tuple[int, int, bool]] = []  # named as another part, but with an article inside
    articles = chars = 0

    def flush(inside: bool) -> None:
        nonlocal chars
        if pending:
            text = " ".join(markup.unescape("".join(pending)).split())
            pending.clear()
            if text:
                blocks.append((text, inside))
                chars += len(text)

    def blank(start: int, end: int) -> None:
        blocks[start:end] = [("", False)] * (end - start)

    def close(to: int) -> None:
        while len(stack) > to:
            element = stack.pop()
            digest = element.digest.digest()
            if stack:
                stack[-1].digest.update(digest)
            if element.name in _BLOCKS or element.hints:
                flush(element.inside)
            if element.dropped:
                if element.name != "head" and not (stack and stack[-1].dropped):
                    found.append(_number(digest))
                continue
            if element.hints and not element.holds:
                blank(element.block, len(blocks))
                found[element.seen :] = [_number(digest)]
                continue
            if element.hints:
                unsure.append((element.block, len(blocks), not _REPLIES.isdisjoint(element.hints)))
            if element.name in _BOXES or (element.name in _PROSE and not element.inside):
                if (element.name in _PROSE or element.inside) and chars - element.chars < SHORT:
                    continue
                found.append(_number(digest))
                if found[-1] in template:
                    blank(element.block, len(blocks))

    at = 0
    while True:
        tag = _TAG.search(html, at)
        upto = tag.start() if tag else len(html)
        if upto > at:
            if stack:
                stack[-1].digest.update(html[at:upto].encode())
            if not (stack and stack[-1].dropped):
                pending.append(html[at:upto])
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
            if depth is not None:
                close(depth)
            continue
        if name in _RAW or name in _VOID:
            at = _RAW[name].search(html, at).end() if name in _RAW else at
            if stack:
                stack[-1].digest.update(html[tag.start() : at].encode())
        if name in _RAW:
            continue
        if name in ("br", "td", "th"):
            pending.append(" ")
        if name in _VOID:
            if name == "hr":
                flush(bool(stack) and stack[-1].inside)
            continue
        if name in _BLOCKS:
            # A paragraph ends where the next block starts, a list item or row at the next one.
            ends = "p" if name not in ("li", "tr", "dd", "dt") else name
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].name == ends:
                    close(depth)
                    break
                if stack[depth].name in _BLOCKS:
                    break
        outer = stack[-1] if stack else None
        inside = bool(outer and outer.inside)
        dropped = bool(outer and outer.dropped) or name in _DROPPED or (name == "header" and not inside)
        hints, main = frozenset(), name == "main"
        if not dropped and tag["more"] and name not in ("html", "body"):
            hints, role = _hints(name, tag["more"], inside)
            main = main or role
            if hints and name in _INLINE:
                dropped, hints = not any(element.name in _PROSE for element in stack), frozenset()
        if name in _BLOCKS or hints:
            flush(inside)
        stack.append(_Element(name, dropped, inside or name == "article" or main, hints, len(blocks), len(found), chars, tag[0]))
        if main and not dropped:
            for element in stack:
                element.hints = frozenset()
        elif name == "article" and not dropped:
            named = [element for element in stack if element.hints]
            for element in named:
                element.holds = True
            articles += not named
    close(0)
    flush(False)
    for start, end, replies in unsure:
        if articles or (replies and any(text for text, _ in blocks[:start] + blocks[end:])):
            blank(start, end)
    texts = [text for text, _ in blocks if text]
    longest = sorted([text for text, inside in blocks if text and inside] or texts, key=lambda text: (-len(text), text))[:2]
    return "\n\n".join(texts), set(found), _number(hashlib.blake2b("\n\n".join(longest).encode(), digest_size=8).digest())


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, hashes, articles = [], [], []
        for place, html in enumerate(batch.column("html").to_pylist()):
            _, found, article = read_page(html or "")
            places += [place] * len(found)
            hashes += found
            articles += [article] * len(found)
        rows = pa.array(places, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("host").take(rows), batch.column("page").take(rows), pa.array(hashes, pa.int64()), pa.array(articles, pa.int64())],
            names=["host", "page", "element", "article"],
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)
        texts = [read_page(html or "", frozenset(template or ()))[0] for html, template in both]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def _host(url: str):
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def page_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(host, page, template)`` for each of ``pages`` (host, page, html) with recurring elements.

    ``template`` is the array of the hashes of that page's own recurring
    elements, so its length does not depend on the size of the host. Pages with the same
    article count once, so an article that a site shows at many addresses
    does not become template.
    """
    elements = "host string, page bigint, element bigint, article bigint"
    seen = keep(pages.select("host", "page", "html").mapInArrow(_elements, elements).distinct(), "elements")
    counts = seen.select("host", "element", "article").distinct().groupBy("host", "element").agg(F.count("*").alias("pages"))
    recurring = keep(counts.where(F.col("pages") >= least_pages).select("host", "element"), "recurring")
    dealt = recurring.select("host", "element", F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))).alias("part"))
    own = seen.select("host", "page", "element", F.expr(f"CAST(pmod(page, {DEALT}) AS int)").alias("part"))
    return own.join(dealt, ["host", "element", "part"]).groupBy("host", "page").agg(F.collect_set("element").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages`` (page_id, url, html).

    Blocks of text are in page order with an empty line between them. A null
    or empty page has an empty text; pages without a host are a site of their
    own; repeated rows are read each; other columns are ignored; an empty
    table gives an empty result.
    """
    known = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html", _host("url").alias("host"), F.xxhash64("html").alias("page"))
    found = known.join(keep(page_templates(known), "templates"), ["host", "page"], "left")
    return found.select("page_id", "url", "html", "template").mapInArrow(_texts, "page_id bigint, url string, text string")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page and its length in characters."""
    return extract_text(read_pages(spark, tables_dir)).withColumn("n_chars", F.length("text").cast("bigint"))
