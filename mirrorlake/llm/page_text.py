"""Extracting the main text of web pages with templates deduced by site.

Pages of one host are filled into a template. Its tokens, elements and texts
at their place, occur equally often on the same pages, so tokens with one
occurrence vector form a class. A text in one class with an element around it
belongs to the template: it is there whenever the element is. The class of the
whole page is the template's frame, and classes of elements that only some
pages have are nested in it. All other texts fill the template's slots.

Names of elements and classes tell what a slot is for: an article, an aside
such as a menu or an advert, or neither. The main text is the article, which
stays whole; a page without one has its main text in the slots that are no
asides.

An occurrence vector is kept as one combined hash of its pages and counts, so
a host with very many pages needs no more room than a small one.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mirrorlake.llm.tasks import batch, map_batches
from mirrorlake.llm.url_filter import url_host
from mirrorlake.llm.words import slices
from mirrorlake.session import cut_lineage

#: A class needs so many different pages of a host: fewer may agree by chance.
MIN_PAGES = 5

_ATTRIBUTES = r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-z][^\s/>]*+){_ATTRIBUTES}>
    |</?[a-z!?][^>]*+>""",
    re.I | re.S | re.X,
)
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")
#: Elements without markup inside: they end at their closing tag or with the page.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in ("script", "style", "textarea", "title")}
#: Elements that are left out with all they hold, if they are closed.
_LEFT_OUT = {tag: re.compile(rf"<(/?){tag}(?=[\s/>]){_ATTRIBUTES}>", re.I) for tag in ("noscript", "template", "svg", "iframe", "select", "button", "object")}
#: Browsers nest elements no deeper; those further in count as lying at this depth.
MAX_DEPTH = 512
_CLASSES = re.compile(r"""(?<![\w-])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
#: Elements that hold a page's main text, so nothing around them is an aside.
_WHOLE = frozenset(("html", "body", "main"))
#: Elements that can hold an aside inside an article, told by a whole class name.
_BOXES = frozenset("div section ul ol dl table details figure".split())
#: Elements, and words in their class, id or role, that hold no main text.
_ASIDE_TAGS = frozenset("head nav footer aside form dialog menu".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer"
    " login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related responses search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if in_article:  # where headings and paragraphs are often named after what they say
        return tag in _BOXES and any(name in _ASIDE_NAMES for m in _CLASSES.findall(attributes) for x in m for name in x.lower().split())
    named = _NAMES.findall(attributes) if "=" in attributes else ()
    if not named:
        return False
    words = set(re.split(r"[^a-z0-9]+", " ".join(x for m in named for x in m).lower()))
    return bool(words & _ASIDE_NAMES) or "header" in words


def _ends(page: str, tag: str) -> dict[int, int]:
    """Where each closed element of a kind starts and ends."""
    ends, started = {}, []
    for m in _LEFT_OUT[tag].finditer(page):
        if not m[1] and not _SELF_CLOSED.search(m[2]):
            started.append(m.start())
        elif m[1] and started:
            ends[started.pop()] = m.end()
    return ends


def read_blocks(page: str) -> tuple[list[tuple[str, str, str]], Counter]:
    """The texts of a page's blocks, as (place, text, "article", "aside" or ""),
    and how often each element occurs by place, the page itself at place "".
    Elements that are never closed end with the one around them.

    What holds the body, the main element or the page's longest article is no
    aside, whatever its name, nor are other articles as far out as that one."""
    open_tags: list[tuple[str, str, tuple[int, ...], int | None]] = [("", "", (), None)]  # tag, place, asides around it, article (0: main)
    found, elements, text, at = [], Counter({"": 1}), [], 0
    n_asides, no_asides, articles, sizes = 0, set(), [()], Counter()
    ends: dict[str, dict[int, int]] = {}

    def end_block() -> None:
        if words := html.unescape("".join(text)).split():
            _, place, asides, article = open_tags[-1]
            found.append((place, " ".join(words), asides, article is not None))
            if article and asides == articles[article]:
                sizes[article] += len(found[-1][1])
        text.clear()

    while m := _MARKUP.search(page, at):
        text.append(page[at : m.start()])
        at = m.end()
        closing, tag, attributes = m.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _INLINE and not attributes:
            continue
        self_closed = attributes and attributes[-1] == "/" and _SELF_CLOSED.search(attributes)
        if tag in _RAW or tag in _LEFT_OUT:
            if closing or self_closed:
                continue
            if tag in _RAW:
                end = _RAW[tag].search(page, at)
                at = end.end() if end else len(page)
            else:
                if tag not in ends:
                    ends[tag] = _ends(page, tag)
                at = ends[tag].get(m.start(), at)
            continue
        if closing:
            depth = len(open_tags) - 1 if open_tags[-1][0] == tag else next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                end_block() if tag not in _INLINE or open_tags[depth][2] != open_tags[depth - 1][2] else None
                del open_tags[depth:]
            elif tag not in _INLINE:
                end_block()
            continue
        if tag not in _INLINE:
            end_block()
        if tag in _VOID or self_closed:
            continue
        if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_tags[-1][0] == tag:
            open_tags.pop()
        _, place, asides, article = open_tags[-1]
        if tag in _WHOLE:
            no_asides.update(asides)
        elif tag == "article":
            articles.append(asides)
        elif _is_aside(tag, attributes, article is not None):
            end_block()
            if not asides or len(open_tags) <= MAX_DEPTH:
                n_asides += 1
                asides = (*asides, n_asides)
        place = f"{place}/{tag}" if tag not in _INLINE and len(open_tags) <= MAX_DEPTH else place
        elements[place] += 1
        open_tags.append((tag, place, asides, len(articles) - 1 if tag == "article" else article or 0 if tag == "main" else article))
    text.append(page[at:])
    end_block()
    if sizes:
        around = len(articles[max(sizes, key=sizes.get)])
        no_asides.update(i for asides in articles if len(asides) <= around for i in asides)
    return [(place, words, "aside" if not no_asides.issuperset(asides) else "article" if article else "") for place, words, asides, article in found], elements


def main_text(page: str, template: Callable[[], Collection[int]] = tuple) -> str:
    """A page's main text. `template` gives the keys of its host's template
    texts; it is called for pages without an article only. If all texts are in
    the template, they are what the page says."""
    blocks, elements = read_blocks(page)
    if any(place.rpartition("/")[2] in _ARTICLE for place in elements):
        return " ".join(text for _, text, name in blocks if name == "article")
    fixed = template()
    texts = [(place, text) for place, text, name in blocks if not name]
    return " ".join([text for place, text in texts if text_key(place, text) not in fixed] if fixed else ()) or " ".join(text for _, text in texts)


def text_key(place: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{place} {text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's elements (without a text) and texts by place, with their counts."""
    for b in slices(batches, "html"):
        rows = []
        for host, page in zip(b.column("host").to_pylist(), b.column("html").to_pylist(), strict=True):
            blocks, elements = read_blocks(page or "")
            key = text_key("", page or "")
            rows += [(host, key, place, None, n) for place, n in elements.items()]
            rows += [(host, key, place, text_key(place, text), n) for (place, text), n in Counter((place, text) for place, text, _ in blocks).items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield batch(host=pa.array(columns[0], pa.string()), page=pa.array(columns[1], pa.int64()), place=pa.array(columns[2], pa.string()),
                    text=pa.array(columns[3], pa.int64()), n=pa.array(columns[4], pa.int64()))


def deduce_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, fixed): the keys of each host's template texts.

    Tokens are grouped by host and occurrence vector. A text is in the template
    if its class, found on `min_pages` different pages at least, has an element
    around it."""
    tokens = map_batches(pages.select("host", "html"), _tokens, "host string, page long, place string, text long, n long").distinct()
    vectors = tokens.groupBy("host", "place", "text").agg(F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("pages"))
    classes = vectors.where(F.col("pages") >= min_pages).groupBy("host", "vector").agg(
        F.collect_set(F.when(F.col("text").isNull(), F.concat("place", F.lit("/")))).alias("elements"),
        F.collect_set(F.when(F.col("text").isNotNull(), F.struct(F.concat("place", F.lit("/")).alias("place"), "text"))).alias("texts"))
    inside = F.filter("texts", lambda t: F.exists("elements", lambda e: F.startswith(t["place"], e)))
    return classes.select("host", F.explode(inside["text"]).alias("text")).groupBy("host").agg(F.collect_set("text").alias("fixed"))


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """pages with the main text of `html` in column `text`: its blocks in page
    order, joined by a space, with character references decoded and white space
    turned into single spaces. The text of an article stays whole, however many
    pages repeat it; template texts are left out of pages without an article.

    Pages need url and html. Null or empty html gives an empty text, a null
    url counts as a host of its own, repeated pages are read alike, and a column of
    pages named text is replaced.
    """
    pages = pages.drop("text")
    own, kept = pages.columns, ("url", "html")
    # Own columns get names that clash with none of those used here.
    pages = pages.toDF(*(c if c in kept else f"own {i}" for i, c in enumerate(own)))
    hosted = pages.withColumn("_host", url_host("url"))
    templates = cut_lineage(deduce_templates(hosted.select(F.col("_host").alias("host"), "html"), min_pages), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "html"):
            fixed = b.column("_fixed")
            texts = [main_text(page or "", lambda i=i: set(fixed[i].as_py() or ())) for i, page in enumerate(b.column("html").to_pylist())]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(texts, pa.string())], [*b.schema.names[:-1], "text"])

    joined = hosted.join(templates.select(F.col("host").alias("_host"), F.col("fixed").alias("_fixed")), "_host", "left").select(*pages.columns, "_fixed")
    return map_batches(joined, run, StructType([*pages.schema.fields, StructField("text", StringType())])).toDF(*own, "text")
