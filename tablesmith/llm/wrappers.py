"""Main text of web pages by wrappers inferred per host.

Pages of one host share a template. Their token streams (tags and texts) are aligned one after another
into a union-free regular expression: what occurs on some pages only becomes an optional group, what
recurs side by side a repeated group, and texts that differ become slots. The wrapper's main element
is the innermost fixed element around most of the slots' text. Texts that are the same on all pages belong
to the template, not to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import cut_lineage

#: Pages from which a host's wrapper is inferred: the one with the lowest hash in each of so many buckets.
PAGES_PER_HOST = 12
#: Fewer different pages don't show which texts belong to the template.
LEAST_PAGES = 4
LONGEST_REPEAT = 24
MAIN_SHARE = 0.6

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|select)\b.*?(?:</(?P=raw)\s*>|\Z)|<!\w[^>]*>"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>",
    re.S | re.I,
)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of running text, which never hold a whole article.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split())
HEADLINES = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE = frozenset("nav aside footer form button dialog menu head title".split())
ASIDE_CLASS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)

Item = str | tuple


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name, value)``: open and close tags with their classes, and texts with references decoded."""
    at = 0
    for tag in TOKEN.finditer(html):
        if tag.start() > at:
            yield "text", "#", unescape(html[at : tag.start()])
        at = tag.end()
        if tag["name"]:
            name = tag["name"].lower()
            yield ("close", name, "") if tag["close"] else ("open", name, " ".join(CLASS.findall(tag["rest"])))
    if at < len(html):
        yield "text", "#", unescape(html[at:])


def structure(html: str, template: frozenset[str] = frozenset()) -> list[Item]:
    """The page as wrapper items: ``tag.class``, ``/tag``, and for each block of text ``#``, a slot, or the text
    itself behind ``#`` if it belongs to the template."""
    out, words = [], []
    for kind, name, value in (*tokens(html), ("end", "", "")):
        if kind == "text" or name == "br":
            words.append(value or " ")
        elif name not in INLINE:
            text, words = " ".join("".join(words).split()), []
            if text:
                out.append("#" + text if text in template else "#")
            if name:
                out.append("/" + name if kind == "close" else f"{name}.{value}" if value else name)
    return fold(out)


def template_texts(pages: list[str]) -> frozenset[str]:
    """Blocks of text that all pages have. If they make up half of a page, the host repeats an article, and none counts."""
    if len(pages) < LEAST_PAGES:
        return frozenset()
    blocks = [main_text(page, "body").split("\n\n") for page in pages]
    shared = frozenset(blocks[0]).intersection(*blocks[1:]) - {""}
    repeated = any(2 * sum(len(x) for x in page if x in shared) >= sum(map(len, page)) for page in blocks)
    return frozenset() if repeated else shared


def fold(items: list[Item]) -> list[Item]:
    """Groups of items that recur side by side become one repeated group, short groups first."""
    for length in range(1, LONGEST_REPEAT + 1):
        out, at = [], 0
        while at < len(items):
            group, end = items[at : at + length], at + length
            while len(group) == length and items[end : end + length] == group:
                end += length
            if end > at + length:
                out.append(group[0] if length == 1 and isinstance(group[0], tuple) else ("+", *group))
                at = end
            else:
                out.append(items[at])
                at += 1
        items = out
    return items


def align(wrapper: list[Item], page: list[Item]) -> list[Item]:
    """The wrapper generalised so that it also matches the page."""
    out: list[Item] = []
    for what, a, b, c, d in SequenceMatcher(None, wrapper, page, autojunk=False).get_opcodes():
        left, right = wrapper[a:b], page[c:d]
        if what == "equal":
            out += left
        elif left and right and left[0] in (("+", *right), ("?", *right)) and len(left) == 1:
            out += left  # one turn of a repeated group, or an optional group that is there
        elif left and right and right[0] == ("+", *left) and len(right) == 1:
            out += right
        else:
            out += [x if isinstance(x, tuple) and x[0] == "?" else ("?", x) for x in left]
            out += [("?", x) for x in right]
    return fold(out)


def main_element(wrapper: list[Item], pages: list[str]) -> str | None:
    """The innermost element that every page has once and that holds most of the text outside links and asides."""
    fixed = [x for x in wrapper if isinstance(x, str) and x[0] not in "#/"]
    fixed = [x for x in fixed if fixed.count(x) == 1 and x.split(".")[0] not in VOID | ASIDE | PROSE]
    share = dict.fromkeys(fixed, 0.0)
    for page in pages:
        inside, total = dict.fromkeys(fixed, 0), 0
        for text, path in texts_with_paths(page):
            total += len(text)
            for name in set(path) & inside.keys():
                inside[name] += len(text)
        for name in fixed:
            share[name] += inside[name] / max(total, 1) / len(pages)
    enough = [name for name in fixed if share[name] >= MAIN_SHARE]
    return enough[-1] if enough else None


def texts_with_paths(html: str) -> Iterator[tuple[str, list[str]]]:
    """Each text outside links and asides with the elements around it."""
    path: list[str] = []
    for kind, name, value in tokens(html):
        if kind == "open":
            _enter(path, name, value)
        elif kind == "close":
            _leave(path, name)
        elif kind == "text" and value.strip() and not any(_is_aside(x) or x.split(".")[0] == "a" for x in path):
            yield value.strip(), path


def _enter(path: list[str], name: str, classes: str) -> None:
    """Open an element; a paragraph that was left open ends before the next block."""
    if name not in INLINE and any(x.split(".")[0] == "p" for x in path):
        _leave(path, "p")
    if name not in VOID:
        path.append(f"{name}.{classes}" if classes else name)


def _leave(path: list[str], name: str) -> None:
    """Close the innermost element of that name and all that were left open in it."""
    for at in range(len(path) - 1, -1, -1):
        if path[at].split(".")[0] == name:
            del path[at:]
            return


def _is_aside(element: str) -> bool:
    name, _, classes = element.partition(".")
    return name in ASIDE or bool(classes and name not in ("html", "body", "article", "main") and ASIDE_CLASS.search(classes))


def _is_article(path: list[str], root: str | None) -> bool:
    """Whether text at ``path`` is inside ``root`` and no aside. Of a header only the headline counts."""
    if root is None:
        inner = path
    elif root in path:
        inner = path[path.index(root) + 1 :]
    else:
        return False
    names = [x.split(".")[0] for x in inner]
    if "header" in names and (root in (None, "body") and "article" not in names or not HEADLINES.intersection(names)):
        return False
    return not any(map(_is_aside, inner))


def main_text(html: str, main: str | None, template: frozenset[str] = frozenset()) -> str:
    """The text inside the element ``main``, a block for each block element, without asides and ``template`` texts.

    A page without that element is read from its ``article``, ``main`` or ``body``, or else as a whole.
    """
    names = [main] if main else []
    found = {f"{n}.{v}" if v else n for k, n, v in tokens(html) if k == "open"}
    root = next((x for x in [*names, "article", "main", "body"] if x in found), None)
    blocks, words, path = [], [], []
    for kind, name, value in tokens(html):
        if kind == "text":
            if _is_article(path, root):
                words.append(value)
            continue
        if name == "br":
            words.append(" ")
        elif name not in INLINE:
            blocks.append("".join(words))
            words = []
        if kind == "open":
            _enter(path, name, value)
        elif kind == "close":
            _leave(path, name)
    blocks.append("".join(words))
    return "\n\n".join(x for x in (" ".join(block.split()) for block in blocks) if x and x not in template)


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mains, templates, shapes = [], [], []
        for pages in batch.column("pages").to_pylist():
            template = template_texts(pages)
            wrapper = structure(pages[0], template)
            for page in pages[1:]:
                wrapper = align(wrapper, structure(page, template))
            mains.append(main_element(wrapper, pages))
            templates.append(sorted(template))
            shapes.append(expression(wrapper))
        columns = [batch.column("host"), pa.array(mains, pa.string()), pa.array(templates, pa.list_(pa.string())), pa.array(shapes, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["host", "main", "template", "wrapper"])


def expression(items: list[Item] | tuple) -> str:
    """The wrapper as a readable regular expression over tags."""
    return " ".join(x if isinstance(x, str) else f"({expression(x[1:])}){x[0]}" for x in items)


def host_of(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, main, template, wrapper)`` per host of ``pages(url, html)``; pages without a host share one wrapper."""
    drawn = pages.where("html is not null").select(host_of().alias("host"), "html", F.xxhash64("url", "html").alias("draw"))
    drawn = drawn.groupBy("host", F.pmod("draw", F.lit(PAGES_PER_HOST)).alias("bucket")).agg(F.min_by("html", "draw").alias("html"))
    drawn = drawn.groupBy("host").agg(F.sort_array(F.collect_set("html")).alias("pages"))
    return drawn.mapInArrow(_infer, "host string, main string, template array<string>, wrapper string")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *kept, html, main, template = batch.columns
        texts = [main_text(h.as_py() or "", m.as_py(), frozenset(t.as_py() or ())) for h, m, t in zip(html, main, template, strict=True)]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], [*batch.schema.names[:-3], "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` but html, with ``text``: the page's main text, blocks parted by an empty line.

    NULL and empty pages have an empty text. An existing column text is replaced.
    """
    wrappers = cut_lineage(infer_wrappers(pages)).select(F.col("host").alias("_host"), F.col("main").alias("_main"), F.col("template").alias("_template"))
    kept = [c for c in pages.columns if c not in ("html", "text")]
    rows = pages.select(*kept, "html", host_of().alias("_host")).join(wrappers, "_host", "left").select(*kept, "html", "_main", "_template")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name in kept)
    return rows.mapInArrow(_extract, schema + "text string")
