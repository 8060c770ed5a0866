"""Main text of web pages, without page furniture and without what a site repeats on its pages.

Every element outside an article gets a hash of its subtree. Hashes are counted per host, and subtrees that
recur on a large share of a host's pages are its template and go. Elements whose tag, role or class says that they are
menus, footers, adverts, comments and the like go wherever they stand, unless they hold the page's article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from itertools import takewhile

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.storage import saved

#: A subtree belongs to a host's template from this many pages on, if they are also this share of the host's pages.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.3

_MARKUP = (
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>%s)>"
    r"|(?P<unclosed></?[a-z][^>]*+>)|<[!?][^>]*+>"
)
_TOKEN = re.compile(_MARKUP % """(?:"[^"]*+"|'[^']*+'|[^>"'])*+""", re.S | re.I)
#: For the rest of a page after a quote that is never closed.
_TOKEN_WITHOUT_QUOTES = re.compile(_MARKUP % "[^>]*+", re.S | re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q ruby rp rt s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_FURNITURE_TAGS = frozenset("nav footer aside form button select menu dialog head object audio video canvas".split())
#: Articles in these are teasers for other pages.
_ASIDES = frozenset("nav aside footer".split())
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
_FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo banner cookie cookies consent gdpr notice"
    " notification newsletter subscribe subscription popup modal overlay comment comments disqus replies sidebar menu nav navbar navigation"
    " breadcrumb breadcrumbs footer masthead share sharing social related recommended widget pagination pager login signup search".split()
)
#: Words that say where furniture stands or what it is made of. Any other word, as in has-sidebar, makes a name no furniture.
_PLACING_WORDS = frozenset(
    "site page global main primary secondary top bottom left right header article post posts entry articles stories links link list items"
    " item box block area section wrapper wrap container inner outer bar panel slot unit form button buttons icons message thread"
    " media text dialog".split()
)
#: Inside an article these name a part of the text, such as a restaurant's menu.
_TEXT_IN_ARTICLES = frozenset("menu notice search".split())
#: Outside articles, names of what stands around the text.
_FRAME_NAMES = frozenset("legal imprint colophon copyright site-info siteinfo top-bar topbar".split())
_HEADER_NAME = re.compile(r"(?:site-?|page-?)?header", re.I)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|$)""", re.I)
_CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre"
    " section table ul".split()
)
_CLOSES_ITSELF = frozenset("li dt dd tr td th option".split())


def _names_furniture(names: str, in_article: bool) -> bool:
    """Whether one of the names in a class or id is made of furniture words, and of words for its place at most."""
    for name in names.lower().split():
        words = {word.rstrip("0123456789") for word in re.split("[-_]+", name)} - {""}
        if words & _FURNITURE_WORDS and words <= _FURNITURE_WORDS | _PLACING_WORDS and not (in_article and words <= _TEXT_IN_ARTICLES):
            return True
        if not in_article and name in _FRAME_NAMES:
            return True
    return _HEADER_NAME.fullmatch(names) is not None


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in {"article", "main", "body", "html"}:
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").strip()
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return True
        if name == "role" and value.lower() in _FURNITURE_ROLES:
            return True
        if name in {"class", "id"} and _names_furniture(value, in_article):
            return True
    return False


class _Element:
    __slots__ = ("tag", "start", "first_block", "parts", "gone", "article")

    def __init__(self, tag: str, start: int, first_block: int, gone: bool, article: bool) -> None:
        self.tag, self.start, self.first_block, self.gone, self.article = tag, start, first_block, gone, article
        self.parts: list[str] = []


def read_page(html: str, template: Collection[int] = (), spared: frozenset[int] = frozenset()) -> tuple[list[str], set[int]]:
    """The page's text blocks without furniture and ``template`` subtrees, and the hashes of its subtrees.

    Hashes cover tags and text, not attributes, of block elements with text outside ``article`` and ``main``:
    what articles of a site have in common is their own text. Elements in ``spared`` (by where their tag ends) are
    no furniture; where furniture holds the page's ``main``, or its only articles, the page is read again without it.
    """
    held: dict[str, set[int]] = {"main": set(), "article": set()}
    article_found = False
    blocks: list[str] = []
    hashes: set[int] = set()
    text: list[str] = []
    top = _Element("", 0, 0, False, False)
    stack = [top]
    open_tags: Counter[str] = Counter()

    def end_block() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if block:
                top.parts.append(block)
                if not top.gone:
                    blocks.append(block)

    def close() -> None:
        nonlocal top
        end_block()
        done = stack.pop()
        open_tags[done.tag] -= 1
        top = stack[-1]
        if done.parts:
            value = xxhash.xxh64_intdigest("\0".join([done.tag, *done.parts])) >> 1
            top.parts.append(f"\1{value}")
            if not done.article and not done.gone:
                hashes.add(value)
                if value in template:
                    del blocks[done.first_block :]

    # Each step looks no further than the last ">", and past an unclosed quote only once, so time grows with length.
    at, end, pattern, tail = 0, html.rfind(">") + 1, _TOKEN, True
    while token := pattern.search(html, at, end):
        if token["unclosed"]:
            pattern = _TOKEN_WITHOUT_QUOTES
        tail = token["open_comment"] is None and token["open_raw"] is None
        if token.start() > at:
            text.append(html[at : token.start()])
        at = token.end()
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag in _INLINE and not (token["attributes"] and _is_furniture(tag, token["attributes"], top.article)):
            if tag == "br":
                text.append(" ")
            elif not token["end"] or all(x.tag != tag for x in stack[-3:]):
                continue
        if token["end"]:
            if open_tags[tag]:
                while top.tag != tag:
                    close()
                close()
            elif tag not in _INLINE:
                end_block()
            continue
        if tag in _VOID:
            if tag not in _INLINE:
                end_block()
            continue
        end_block()
        if (top.tag == "p" and tag in _CLOSES_PARAGRAPH) or (top.tag == tag and tag in _CLOSES_ITSELF):
            close()
        gone = top.gone or (at not in spared and _is_furniture(tag, token["attributes"], top.article))
        if tag in held:
            if not gone:
                article_found = True
            elif not any(open_tags[aside] for aside in _ASIDES):
                # Where an element is held already, so are all around it.
                held[tag].update(x.start for x in takewhile(lambda x: x.start not in held[tag], reversed(stack)))
        top = _Element(tag, at, len(blocks), gone, top.article or tag in {"article", "main"})
        stack.append(top)
        open_tags[tag] += 1
    if tail:
        text.append(html[at:].partition("<!--")[0])
    while len(stack) > 1:
        close()
    end_block()
    wrappers = held["main"] or (set() if article_found else held["article"])
    return read_page(html, template, spared | wrappers) if wrappers else (blocks, hashes)


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """(``page_id``, ``url``, ``text``) of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks of text stand in page order, two line breaks apart, with character references decoded and white
    space inside a block turned into one space. Null html and pages without main text give an empty text. Pages
    without a readable host are counted as one host. Rows that repeat a page come back repeated, each with the
    same text; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(read_page(html.as_py() or "")[1]) for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), batch.column(3), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "host", "copy", "subtrees"])

    seen = pages.select(F.col("page_id").cast("long"), host.alias("host"), F.col("html").cast("string"), F.xxhash64("html").alias("copy"))
    seen = saved(seen.mapInArrow(subtrees, "page_id long, host string, copy long, subtrees array<long>"), "page-subtrees")
    each = seen.select("page_id", "host", "copy", F.explode("subtrees").alias("subtree"))
    # Copies of one page count once: what only they share is their text, not a template.
    pages_with = each.select("host", "subtree", "copy").distinct().groupBy("host", "subtree").count()
    host_pages = seen.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = pages_with.where(F.col("count") >= template_pages).join(host_pages, "host")
    recurring = recurring.where(F.col("count") >= template_share * F.col("pages")).select("host", "subtree")
    # Per page, no more hashes than it has elements, however large its host's template is.
    on_page = each.join(recurring, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("template"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(2), batch.column(3))
            found = ["\n\n".join(read_page(html.as_py() or "", set(template.as_py() or ()))[0]) for html, template in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], names=["page_id", "url", "text"])

    whole = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return whole.join(on_page, "page_id", "left").select("page_id", "url", "html", "template").mapInArrow(
        texts, "page_id long, url string, text string"
    )
