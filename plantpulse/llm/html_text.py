"""Main text of web pages, by wrappers that are inferred from the pages of each host.

A wrapper describes what the pages of a host have in common: an expression of constants and slots, to
which the text blocks of all pages are aligned in order. Constants are text of the template, and what
fills the slots is a page's own. The wrapper also tells in which element the article lies, so that
text around it is left out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.config import fresh_dir, work_root
from plantpulse.llm.batches import text_slices
from plantpulse.llm.expressions import infer_expressions, matches, written

# Elements that end the paragraph before them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre "
    "section summary table tbody tfoot thead title tr ul".split())
ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*"
EMBEDDED = "(?:svg|object|select)"
# Embedded elements may close themselves. One without an end tag ends where the next block starts or
# the one around it ends; an end tag that follows another element of the kind belongs to that one.
TOKENS = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>"
    rf"|<{EMBEDDED}\b{ATTRIBUTES}/>"
    rf"|<(?P<closed>{EMBEDDED})\b(?:(?!<(?P=closed)\b).)+?</(?P=closed)\s*>"
    rf"|<(?P<open>{EMBEDDED})\b{ATTRIBUTES}>.*?(?:</(?P=open)\s*>|(?=</?(?:{'|'.join(BLOCKS)})\b)|$)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea)\b.*?(?:</(?P=raw)\s*>|$)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>{ATTRIBUTES}|[^>]*)>",
    re.DOTALL | re.IGNORECASE)
WHOLE = frozenset("html body article main".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACES = frozenset("br td th option img".split())
# A new one of these closes an open one of the same kind.
CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr"}
# Elements without any text of the article.
APART = frozenset("head nav footer aside form button dialog menu".split())
# Words in a class, id or role that say the same, if the host's pages bear them out.
APART_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disclaimer footer login menu modal nav navbar navigation newsletter notice "
    "popup promo promotion related respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe widget".split())
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Only of these does an id say what they are for. Others often have one made from a heading.
IDENTIFIED = frozenset("center details div dl fieldset ol table ul".split())
VALUES = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
MAY_HIDE = re.compile("hidden|display", re.IGNORECASE)
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Headings may be the same in all articles of a host, such as those of recipes.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th".split())
TITLE = re.compile(r"<h1\b", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Text of the template is on so many different pages, and on this share of those that could have it.
SAME_PAGES = 5
SAME_SHARE = 0.9
INSIDE = "in an article: "  # before names of parts that are left out there too
# A part beside the article is on this share of all pages.
SIDE_SHARE = 0.5
# The pages of a large host are dealt out by this many values, and their texts are joined by so many.
DEALT, COPIES = 64, 16


def is_apart(name: str, attributes: str, inside_article: bool) -> bool:
    """Does the element surely hold something other than the article?"""
    if name in APART or (name == "header" and not inside_article):
        return True
    return name not in WHOLE and is_hidden(attributes)


def is_hidden(attributes: str) -> bool:
    """Does an attribute of its own, a class or a style keep the element from being shown?"""
    if not (attributes and MAY_HIDE.search(attributes)):
        return False
    values = {name.lower(): value.strip("\"'").lower() for name, value in VALUES.findall(attributes)}
    return ("hidden" in values or "hidden" in values.get("class", "").split()
            or bool(NOT_SHOWN.search(values.get("style", ""))))


def side_name(name: str, attributes: str) -> str:
    """What an element is called, without numbers, if that suggests a part beside the article."""
    if not attributes or name in WHOLE:
        return ""
    values = [value.strip("\"'") for kind, value in NAMES.findall(attributes)
              if kind.lower() != "id" or name in IDENTIFIED]
    if APART_WORDS.isdisjoint(w.lower() for value in values for w in WORD.findall(value)):
        return ""
    return " ".join([name, *(re.sub(r"\d+", "", value) for value in values)])


def blocks(page: str, sides: set[str] | None = None,
           named: set[str] | None = None) -> list[tuple[str, str]]:
    """The text blocks of a page without those apart from the article, see :func:`parse`. An element
    that holds most of the text is never left out for what it is or is called if its absence leaves
    nothing, or takes away the page's only title."""
    whole: set[int] = set()
    while True:
        left_out: dict[int, list[int]] = {}
        found = list(parse(page, whole, left_out, sides, named))
        if not left_out:
            return found
        start, (end, size) = max(left_out.items(), key=lambda item: item[1][1])
        others = sum(len(text) for _, text in found) + sum(n for _, n in left_out.values()) - size
        title = TITLE.search(page, start, end)
        lost = title and not (TITLE.search(page, 0, start) or TITLE.search(page, end))
        if size <= others or (found and not lost):
            return found
        whole.add(start)


def parse(page: str, whole: set[int], left_out: dict[int, list[int]], sides: set[str] | None,
          named: set[str] | None) -> Iterator[tuple[str, str]]:
    """The text blocks of a page that may belong to its article, each with the path of the elements
    around it. Inline elements are no part of a path. Missing end tags are made up for.

    Elements with a :func:`side_name` are left out if it is in ``sides``, or all of them without
    ``sides``; in an article element, if it is there after ``INSIDE``. The names are added to ``named``. Elements that begin at a place in ``whole`` are not left
    out. Where others begin, ``left_out`` gets their end and how much text they hold.
    """
    begun = 0  # where the outermost element begins that is being left out
    stack: list[tuple[str, bool]] = []  # element, and is it or one around it apart from the article
    pieces: list[str] = []

    def flush() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield "/".join(name for name, _ in stack), text

    def close(names: str) -> None:
        """Leave the innermost of these elements, but none beyond the block that holds it."""
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names.split():
                del stack[i:]
                return
            if stack[i][0] in ("ul", "ol", "dl", "table", "article", "body", "div", "section"):
                return

    def apart(name: str, attributes: str, start: int) -> bool:
        nonlocal begun
        inside = any(n in ("article", "main") for n, _ in stack)
        found = is_apart(name, attributes, inside)
        if not found:
            side = side_name(name, attributes)
            if side and named is not None:
                named.add(side)
            found = bool(side) and (sides is None or (INSIDE * inside + side) in sides)
        if found and start not in whole:
            begun = start
            return True
        return False

    at = 0
    for token in TOKENS.finditer(page):
        if not (stack and stack[-1][1]):
            pieces.append(page[at:token.start()])
        elif token.start() > at:
            hidden = left_out.setdefault(begun, [0, 0])
            hidden[0] = token.start()
            hidden[1] += len(page[at:token.start()].strip())
        at = token.end()
        name = (token["name"] or "").lower()
        if name in SPACES:
            pieces.append(" ")
        if name not in BLOCKS:
            if token["end"]:
                if stack and stack[-1][0] == name:
                    stack.pop()
            elif name and name not in VOID:
                # Of inline elements, only those apart from the article are followed to their end.
                around = stack[-1] if stack else ("", False)
                if name == around[0] if around[1] else apart(name, token["attributes"], token.start()):
                    stack.append((name, True))
            continue
        yield from flush()
        if token["end"]:
            if any(open_name == name for open_name, _ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID:
            if name in CLOSES:
                close(CLOSES[name])
            stack.append((name, bool(stack and stack[-1][1]) or apart(name, token["attributes"], token.start())))
    if not (stack and stack[-1][1]):
        pieces.append(page[at:])
    yield from flush()


def host_of(url: str | None) -> str:
    return (url or "").partition("//")[2].partition("/")[0].lower()


def mark_of(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") >> 1


def article_of(path: str) -> str:
    """The article element on a path, or nothing."""
    names = path.split("/")
    for name in ("article", "main"):
        if name in names:
            return "/".join(names[:names.index(name) + 1])
    return ""


def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page its host, the marks of its blocks in order, a ``key`` that equal pages share, and
    ``parts`` to be counted: each path, each text (with its mark), with a slash at the end of
    ``path`` the page as a whole and its article elements, and with ``<`` before it each name of a
    part that may stand beside the article."""
    for rows in text_slices(batches, "html"):
        hosts, keys, marks, ends, parts, part_ends = [], [], [], [0], [], [0]
        for url, page in zip(rows.column("url").to_pylist(), rows.column("html").to_pylist()):
            sizes = {("/", -1): 0}
            start, named = len(marks), set()
            for path, text in blocks(page, named=named):
                marks.append(mark_of(path, text))
                sizes[path, marks[-1]] = len(text)
                article = article_of(path)
                for whole in (path, "/", *([article + "/"] if article else [])):
                    sizes[whole, -1] = sizes.get((whole, -1), 0) + len(text)
            parts += [(*part, chars) for part, chars in sizes.items()]
            parts += [("<" + name, -1, 0) for name in named]
            hosts.append(host_of(url))
            keys.append(mark_of("\n".join(sorted(named)), repr(marks[start:])))
            ends.append(len(marks))
            part_ends.append(len(parts))
        columns = list(zip(*parts)) or [()] * 3
        kinds = [pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_pydict({
            "host": pa.array(hosts, pa.string()), "key": pa.array(keys, pa.int64()),
            "marks": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(marks, pa.int64())),
            "parts": pa.ListArray.from_arrays(pa.array(part_ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "mark", "chars"]))})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of ``pages`` (``url``, ``html``).

    Returns ``host``; ``region``, the element in which the article lies; ``sides``, the names of parts
    beside the article; ``wrapper``, the expression that the host's pages follow (see
    :mod:`plantpulse.llm.expressions`); and ``fixed``, the marks of its constants in their order. All
    pages count, equal ones once. Text is a constant if nearly all pages have it that could.
    """
    work_root(pages.sparkSession)
    outlines = (pages.select("url", F.coalesce("html", F.lit("")).alias("html"))
                .mapInArrow(outline, "host string, key long, marks array<long>, parts array<struct<"
                            "path: string, mark: long, chars: long>>")
                .dropDuplicates(["host", "key"]).checkpoint())
    parts = outlines.select("host", F.explode("parts").alias("part")).select("host", "part.*")

    def counted(kept: Column) -> DataFrame:
        return (parts.where(kept).groupBy("host", "path", "mark")
                .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars")))

    wholes = counted(F.col("mark") < 0)
    # No more than a few texts of each path are on so many of the pages that have the path.
    texts = (counted(F.col("mark") >= 0).where(F.col("pages") >= SAME_PAGES)
             .join(wholes.select("host", "path", F.col("pages").alias("possible")), ["host", "path"])
             .where(F.col("pages") >= SAME_SHARE * F.col("possible")).drop("possible"))
    wrappers = wholes.unionByName(texts).groupBy("host").applyInPandas(
        join_parts, "host string, region string, sides array<string>, same array<long>").checkpoint()

    every = F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))).alias("dealt")
    same = wrappers.where(F.size("same") > 0).select("host", "same", every)
    streams = (outlines.select("host", "key", "marks", F.filter("parts", lambda p: p["mark"] >= 0).alias("texts"),
                               F.pmod("key", F.lit(DEALT)).cast("int").alias("dealt"))
               .join(same, ["host", "dealt"], "left"))
    constants = F.filter("parts", lambda p: (p["mark"] >= 0) & (p["pages"] >= SAME_PAGES))
    expressions = infer_expressions(streams).select(
        "host", written(F.col("parts")).alias("wrapper"), F.transform(constants, lambda p: p["mark"]).alias("fixed"))
    return wrappers.drop("same").join(expressions, "host", "left")


def join_parts(rows: pd.DataFrame) -> pd.DataFrame:
    """Where the article of one host lies, and which texts are constants, from the counts of its parts."""
    is_side = rows["path"].str.startswith("<")
    total = rows.loc[rows["path"] == "/", "pages"].iloc[0]
    often = rows[is_side & (rows["pages"] >= SIDE_SHARE * total)]
    # In an article, a name that only a few pages have shows nothing.
    sides = [*often["path"].str[1:], *(INSIDE + often.loc[often["pages"] >= SAME_PAGES, "path"].str[1:])]
    rows = rows[~is_side]
    is_text, is_element = rows["mark"] >= 0, rows["path"].str.endswith("/")
    wholes = rows[~is_text].set_index("path")
    # The article element that most pages have text in, if there is one.
    articles = rows[is_element & (rows["path"] != "/")]
    region = max(zip(articles["pages"], articles["path"]), default=(0, ""))[1]

    # Texts by the element whose pages could have them: the article, or their own path outside it.
    found: dict[str, list[tuple[int, int]]] = {}
    texts = rows[is_text]
    for path, mark, pages, chars in zip(texts["path"], texts["mark"], texts["pages"], texts["chars"]):
        whole = region if region and (path + "/").startswith(region) else path
        if path.rpartition("/")[2] in HEADINGS:
            continue
        if pages >= SAME_SHARE * wholes.at[whole, "pages"]:
            found.setdefault(whole, []).append((mark, chars))
    same = []
    for whole, group in found.items():
        share = sum(chars for _, chars in group) / wholes.at[whole, "chars"]
        # Pages that have most of an article in common are copies of each other and not a template.
        # Outside it, an element may hold nothing but text of the template.
        if share <= 0.5 or (share == 1 and whole != region):
            same += [mark for mark, _ in group]
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "region": [region.rstrip("/")],
                         "sides": [sides], "same": [same]})


def main_text(page: str, region: str, sides: set[str], fixed: list[int]) -> str:
    """What fills the slots of a page's wrapper in its region, or in the whole page if it has nothing
    there. Text that the wrapper has as a constant at the same point is left out."""
    found = blocks(page, sides)
    found = [b for b in found if region and (b[0] + "/").startswith(region + "/")] or found
    if fixed:
        marks, known = [mark_of(*b) for b in found], set(fixed)
        places = [i for i, mark in enumerate(marks) if mark in known]
        template = {places[k] for _, k in matches(fixed, [marks[i] for i in places])}
        found = [b for i, b in enumerate(found) if i not in template]
    return "\n".join(text for _, text in found)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page in ``pages`` (``page_id``, ``url``, ``html``).

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, reader comments and
    text of the host's template are left out. Character references are decoded, white space in a block becomes one space, and
    blocks stand on lines of their own. A null or empty page has an empty text. Pages without a
    host in their ``url`` share one wrapper.
    """
    # Spark knows the size of a stored table. It sends a small one to all tasks, so that no page is shuffled.
    path = fresh_dir(pages.sparkSession, "wrappers")
    infer_wrappers(pages).select("host", "region", "sides", "fixed").write.parquet(path)
    wrappers = pages.sparkSession.read.parquet(path)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^/]*//([^/]*)", 1))
    copies = wrappers.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    rows = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
            .withColumn("copy", F.pmod(F.xxhash64("page_id", "url"), F.lit(COPIES)).cast("int"))
            .join(copies, ["host", "copy"], "left"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [main_text(page, region or "", set(sides or ()), fixed or [])
                     for page, region, sides, fixed in zip(*(
                         part.column(c).to_pylist() for c in ("html", "region", "sides", "fixed")))]
            yield pa.RecordBatch.from_pydict({
                "page_id": part.column("page_id"), "url": part.column("url"),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return rows.select("page_id", "url", "html", "region", "sides", "fixed").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
