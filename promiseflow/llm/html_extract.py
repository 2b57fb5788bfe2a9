"""Main text of web pages by wrappers inferred from the pages of each host.

A wrapper is a regular expression without unions over a page's structure:
elements in order, each perhaps optional or repeated, with slots for text.
Pages of a host are aligned one after the other. Where they differ, the
mismatch becomes an optional group or a repeated one, and text becomes a slot,
so the wrapper of a host accepts all of its pages. A slot also remembers whether
its text is the same on all pages that have it; such text belongs to the template
of the host. The slots that may hold the article are then chosen once per wrapper,
by kind of container, then by text that changes from page to page, and every page
gives the text of the first kind that it fills.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from promiseflow.llm import words as W
from promiseflow.session import materialize, ship_package

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label mark nobr q ruby rt rp s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are part of the text of the container around them.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd ul ol dl pre blockquote hr table thead tbody tr td th figure figcaption".split())
#: Elements whose content is no markup.
RAW = "script|style|textarea|title|noscript|iframe|xmp|noframes"
#: Elements that a new one of the same set closes.
CLOSED_BY = {"p": frozenset("p address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                            "ol pre section table ul".split()),
             "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}), "tr": frozenset({"tr"}),
             "td": frozenset({"td", "th", "tr"}), "th": frozenset({"td", "th", "tr"}), "option": frozenset({"option"})}
#: Elements, and words in class, id or role, that mark everything but the article.
OTHER_TAGS = frozenset("head nav header footer aside form script style noscript template iframe button select textarea menu dialog "
                       "title svg object canvas audio video map".split())
OTHER_WORDS = re.compile(
    r"(?:^|[^a-z])(?:nav|navbar|navigation|menu|header|footer|sidebar|aside|ad|ads|advert\w*|adsense|banner|promo\w*|sponsor\w*|"
    r"cookies?|consent|gdpr|notice|alert|comments?|disqus|respond|repl(?:y|ies)|share|sharing|social|related|recommended|"
    r"breadcrumbs?|subscribe|newsletter|signup|popup|modal|overlay|login|search|pagination|pager|toolbar|contentinfo|"
    r"complementary|widgets?)(?:$|[^a-z])")
#: Inline elements are left out only if they are marked as adverts.
ADVERT = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|adsense|promo\w*|sponsor\w*)(?:$|[^a-z])")
#: Kinds of containers of an article, as patterns of their labels.
ARTICLE = (re.compile(r"^article(?:\.|$)|articlebody"), re.compile(r"^main(?:\.|$)|\.main(?:\.|$)"),
           re.compile(r"\.(?:.*[^a-z])?(?:article|post|entry|story|main|page)?-?(?:content|body|text)(?:$|[^a-z])"))
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})\b([^>]*+)(?:>|\Z)(.*?)(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)|"
                    r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|[\"'][^>]*+(?:>|\Z)|\Z)|[^<]+|<",
                    re.DOTALL | re.IGNORECASE)
_MARK = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WHITE = re.compile(r"\s+")
SLOT = "#"
#: A text that so many different pages of a host share, and none has otherwise, belongs to its template.
TEMPLATE_PAGES = 3
#: Elements nested deeper count as part of the one around them, as in browsers.
DEEPEST = 200


def _label(tag: str, attributes: str) -> str:
    """Name of an element in wrappers: its tag and the words of its class, id and role, without numbers."""
    marks = " ".join(a or b or c for a, b, c in _MARK.findall(attributes)) if attributes else ""
    return ".".join([tag, *sorted({re.sub(r"\d+", "", w) for w in marks.lower().split()})])


def texts(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Blocks of text of a page with the labels of the elements around them, in page order."""
    path: list[str] = []
    tags: list[str] = []
    count: Counter[str] = Counter()
    held: list[str] = []
    advert: list[str] = []  # open elements from an inline advert on
    for token in _TOKEN.finditer(page):
        tag = token[5]
        if tag is None:
            if not advert and (token[0][0] != "<" or token[0] == "<"):
                held.append(token[0])
            continue
        tag = tag.lower()
        if advert:
            if not token[4]:
                if tag not in VOID and not (token[6] or "").endswith("/"):
                    advert.append(tag)
                continue
            if tag in advert:
                while advert.pop() != tag:
                    pass
                continue
            if tag in INLINE:
                continue
            advert = []  # the element around an advert left open ends it
        if tag in INLINE:
            if tag == "br":
                held.append(" ")
            elif not token[4] and token[6] and ADVERT.search(_label("", token[6])):
                advert = [tag]
            continue
        if held:
            yield tuple(path), "".join(held)
            held = []
        if token[4]:
            if count[tag]:
                while True:
                    count[tags[-1]] -= 1
                    if tags.pop() == tag:
                        break
                del path[len(tags):]
            continue
        while tags and tag in CLOSED_BY.get(tags[-1], ()):
            count[tags.pop()] -= 1
            del path[len(tags):]
        if tag not in VOID and not (token[6] or "").endswith("/"):
            tags.append(tag)
            count[tag] += 1
            if len(tags) <= DEEPEST:
                path.append(_label(tag, token[6]))
                yield tuple(path), ""
    if held:
        yield tuple(path), "".join(held)


# A group of a wrapper is [label, optional, repeated, groups inside]. A slot holds, in place of groups, a code
# of its text and the first few pages seen with it, or nothing once pages differ in the text.


def page_wrapper(page: str) -> list:
    """The structure of one page as a wrapper: neighbours of one kind are one repeated group."""
    root: list = ["", False, False, []]
    open_groups = [root]
    own = zlib.crc32(page.encode())
    for path, text in texts(page):
        del open_groups[len(path) + bool(text):]
        if not text:
            group = [path[-1], False, False, []]
            open_groups[-1][3].append(group)
            open_groups.append(group)
        elif words := text.split():
            open_groups[-1][3].append([SLOT, False, False, [zlib.crc32(" ".join(words).encode()), [own]]])
    return _fold(root)


def _fold(group: list) -> list:
    """Join neighbours with the same label into one repeated group, innermost first."""
    if group[0] == SLOT:
        return group
    inside: list = []
    for one in map(_fold, group[3]):
        if inside and inside[-1][0] == one[0]:
            inside[-1] = align(inside[-1], one, one_page=True)
            inside[-1][2] = True
        else:
            inside.append(one)
    return [*group[:3], inside]


def _same_text(a: list, b: list, one_page: bool) -> list:
    """What a slot remembers of two texts: those of one page follow each other, those of different pages must agree."""
    if not a or not b:
        return []
    if one_page:
        return [zlib.crc32(f"{a[0]} {b[0]}".encode()), a[1]]
    return [a[0], sorted({*a[1], *b[1]})[:TEMPLATE_PAGES]] if a[0] == b[0] else []


def align(a: list, b: list, one_page: bool = False) -> list:
    """The wrapper that accepts what either of two groups with one label accepts."""
    ours, theirs = a[3], b[3]
    if a[0] == SLOT:
        return [SLOT, a[1] or b[1], a[2] or b[2], _same_text(ours, theirs, one_page)]
    labels, others = [x[0] for x in ours], [x[0] for x in theirs]
    if labels == others:
        return [a[0], a[1] or b[1], a[2] or b[2], [align(x, y, one_page) for x, y in zip(ours, theirs, strict=True)]]
    inside: list = []
    for kind, i, i_end, j, j_end in SequenceMatcher(None, labels, others, autojunk=False).get_opcodes():
        if kind == "equal":
            inside += [align(x, y, one_page) for x, y in zip(ours[i:i_end], theirs[j:j_end], strict=True)]
        else:
            inside += [[x[0], True, *x[2:]] for x in (*ours[i:i_end], *theirs[j:j_end])]
    joined: list = []
    for one in inside:  # mismatches may have brought equal neighbours together
        if joined and joined[-1][0] == one[0]:
            before = joined[-1]
            joined[-1] = [one[0], before[1] and one[1], True, align(before, one, one_page)[3]]
        else:
            joined.append(one)
    return [a[0], a[1] or b[1], a[2] or b[2], joined]


def expression(group: list) -> str:
    """A wrapper written as a regular expression over labels."""
    if group[0] == SLOT:
        return SLOT + "?" * group[1]
    return f"{group[0]}({' '.join(map(expression, group[3]))})" + "+" * group[2] + "?" * group[1]


def article_slots(wrapper: list) -> list[frozenset[tuple[str, ...]]]:
    """Where a wrapper's article text may stand: the label paths of the slots, best kind first.

    Slots inside menus, notices, forms and the like are out. Of the others, those
    inside an article element come first, then those inside a main element, then
    those inside a container named as content, then those of containers whose text isn't
    the same on all pages, then all.
    """
    found: list[tuple[str, ...]] = []
    own: set[tuple[str, ...]] = set()

    def walk(group: list, path: tuple[str, ...], around: list[tuple[tuple[str, ...], bool]]) -> None:
        for one in group[3]:
            tag, _, marks = one[0].partition(".")
            if one[0] == SLOT:
                around.append((path, bool(one[3]) and len(one[3][1]) >= TEMPLATE_PAGES))
            elif tag in PARTS and not OTHER_WORDS.search(marks):
                walk(one, (*path, one[0]), around)
            elif tag not in OTHER_TAGS and (tag in ("body", "html") or not OTHER_WORDS.search(marks)):
                container(one, (*path, one[0]))

    def container(group: list, path: tuple[str, ...]) -> None:
        inside: list[tuple[tuple[str, ...], bool]] = []
        walk(group, path, inside)
        found.extend(p for p, _ in inside)
        if not all(template for _, template in inside):
            own.update(p for p, _ in inside)

    container(wrapper, ())
    kinds = [frozenset(p for p in found if any(map(kind.search, p))) for kind in ARTICLE]
    return [*filter(None, [*kinds, frozenset(own)]), frozenset(found)]


def main_text(page: str, slots: list[frozenset[tuple[str, ...]]]) -> str:
    """Text of a page in the first slots that it fills: a line per block, white space inside a block as one space."""
    blocks = [(path, _WHITE.sub(" ", html.unescape(text)).strip()) for path, text in texts(page) if text and path in slots[-1]]
    for kind in slots:
        if inside := [text for path, text in blocks if text and path in kind]:
            return "\n".join(inside)
    return ""


def _wrap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host over all rows of a task."""
    found: dict[str, list] = {}
    for batch in batches:
        for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            one = page_wrapper(page or "")
            found[host] = align(found[host], one) if host in found else one
    yield from _rows(found)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host from the wrappers of a task, which come sorted by host."""
    found: dict[str, list] = {}
    for batch in batches:
        for host, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if found and host not in found:
                yield from _rows(found)
                found = {}
            one = json.loads(text)
            found[host] = align(found[host], one) if host in found else one
    yield from _rows(found)


def _rows(found: dict[str, list]) -> Iterator[pa.RecordBatch]:
    if found:
        yield pa.RecordBatch.from_pydict({"host": pa.array(found, pa.string()),
                                          "wrapper": pa.array(map(json.dumps, found.values()), pa.string())})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper (JSON) of each host, from all of its pages; needs host and html.

    Tasks first align their own pages, so a host with a third of all pages sends
    one wrapper per task; these meet in two steps, spread by a random number first.
    """
    ship_package(pages.sparkSession)
    schema = "host string, wrapper string"
    partial = pages.select("host", "html").mapInArrow(_wrap, schema).withColumn("salt", F.spark_partition_id() % 64)
    partial = partial.repartition("host", "salt").sortWithinPartitions("host").select("host", "wrapper").mapInArrow(_merge, schema)
    return partial.repartition("host").sortWithinPartitions("host").mapInArrow(_merge, schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the article of each page, and add ``n_chars``, its code points.

    ``pages`` needs url and html. Pages without a readable url share one wrapper.
    A null or empty page has an empty text. All rows and other columns stay;
    columns named text or n_chars are replaced.
    """
    name, pattern = W.unused("host", pages), W.unused("wrapper", pages)
    host = F.coalesce(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    rows = pages.drop("text", "n_chars").withColumn(name, F.lower(host))
    wrappers = materialize(infer_wrappers(rows.select(F.col(name).alias("host"), "html")), "page-wrappers").toDF(name, pattern)
    others = [c for c in rows.columns if c not in (name, "html")]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[str, list[frozenset]] = {}
        for batch in batches:
            *kept, page, wrapper = batch.columns
            found = []
            for one, text in zip(page.to_pylist(), wrapper.to_pylist(), strict=True):
                if text not in slots:
                    if len(slots) > 1000:
                        slots.clear()
                    slots[text] = article_slots(json.loads(text))
                found.append(main_text(one or "", slots[text]))
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.string())], [*others, "text"])

    schema = StructType([*(rows.schema[c] for c in others), StructField("text", StringType())])
    return (rows.join(wrappers, name).select(*others, "html", pattern).mapInArrow(extracted, schema)
            .withColumn("n_chars", F.length("text").cast("long")))
