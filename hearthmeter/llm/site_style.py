"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree of elements with their texts as
leaves. An element whose layout and text hardly vary between pages carries
little information: its importance is the entropy of what it holds, over the
pages that have it. A text that most pages repeat in the same element carries
little too. Branches and texts of low importance, and elements that state a side
role by their name or class, are removed from each page; what is left is its
main text. A heading that many pages share, like "Ingredients", stays as long as
the text under it does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter.llm.batches import append_results, unused
from hearthmeter.llm.html_blocks import HEADINGS, read_page
from hearthmeter.session import materialize, new_run_dir

MAIN = {"article", "main"}
SIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "noscript", "template", "svg", "object", "head"}
#: Words in classes, ids and roles that state a side role.
SIDE_WORDS = re.compile(
    r"(?:^|[ _-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|nav\w*|menu|breadcrumbs?|"
    r"sidebar|aside|footer|masthead|toolbar|comments?|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|"
    r"search|widget|copyright|pagination|pager|hidden)(?=$|[ _-])"
)
RESULT = "text string, n_chars long"
#: Paths whose numbers and side words a task remembers.
PATHS = 1 << 14


def host_of(url: str | Column) -> Column:
    """The host of an address in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit(""))


def number(*parts: str | bytes) -> int:
    """A 64-bit number for an element or text."""
    h = blake2b(digest_size=8)
    for part in parts:
        h.update(part if isinstance(part, bytes) else f"{part}\n".encode("utf-8", "surrogatepass"))
    return int.from_bytes(h.digest(), "little", signed=True)


def elements(path: tuple[str, ...]) -> tuple[int, ...]:
    """The numbers of the elements on a path, from the outside in."""
    return tuple(number("\n".join(path[:k])) for k in range(1, len(path) + 1))


def side_element(path: tuple[str, ...]) -> bool:
    """Whether the name of an element on the path states a side role. A header within an article belongs to it; a form may hold a whole page."""
    within = False
    for element in path:
        name = element.split(" ", 1)[0]
        if name in SIDE and name != "form" and not (within and name == "header"):
            return True
        within |= name in MAIN
    return False


def side_words(path: tuple[str, ...]) -> tuple[tuple[int, bool], ...]:
    """(depth, whole) of the elements on the path that are forms or have a side word; ``whole``: as a whole class, id or role."""
    found = []
    for depth, element in enumerate(path, 1):
        name, _, words = element.partition(" ")
        whole = any(SIDE_WORDS.fullmatch(w) for w in words.split())
        if name not in ("html", "body") and (whole or name not in MAIN and (name == "form" or SIDE_WORDS.search(words))):
            found.append((depth, whole))
    return tuple(found)


def is_main(path: tuple[str, ...]) -> bool:
    return any(e.split(" ", 1)[0] in MAIN or "role main" in e for e in path)


def without_sides(blocks: list[tuple[tuple[str, ...], str]], side_element: Callable = side_element, side_words: Callable = side_words) -> list[str]:
    """The texts outside side elements.

    An element with most of the text is a side element only if a whole class
    says so and text remains outside it: classes like has-sidebar tell what a
    page has, not what the element is.
    """
    blocks = [b for b in blocks if not side_element(b[0])]
    if not any(side_words(path) for path, _ in blocks):
        return [text for _, text in blocks]
    size: Counter = Counter()
    for path, text in blocks:
        for depth in range(len(path) + 1):
            size[path[:depth]] += len(text)

    def left(by_class: bool) -> list[str]:
        return [text for path, text in blocks if not any(whole and by_class or 2 * size[path[:depth]] <= size[()] for depth, whole in side_words(path))]

    return left(True) or left(False)


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, element, text, holds, n): how many pages of a host have an element with the same layout and text.

    Rows with ``text`` count the pages that have that text right in the element.
    Pages with the same story (what lies in article or main elements, else all
    outside side elements) count once, so copies of a page don't make its story
    look like a part of the site's layout.
    """
    names = ["host", "element", "text", "holds", "story"]
    schema = pa.schema([("host", pa.string()), *((c, pa.int64()) for c in names[1:])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, is_side = lru_cache(PATHS)(elements), lru_cache(PATHS)(side_element)
        for batch in batches:
            seen: set = set()
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                blocks = read_page(source).blocks
                inner = [b for b in blocks if not is_side(b[0])]
                story = number(*(text for _, text in [b for b in inner if is_main(b[0])] or inner))
                holds: dict[int, blake2b] = {}
                for path, text in blocks:
                    leaf, ids = number(text), numbers(path)
                    seen.add((host, ids[-1] if ids else 0, leaf, None, story))
                    for depth, element in enumerate(ids, 1):
                        below = number("\n".join(path[depth:])) if depth < len(path) else 0
                        holds.setdefault(element, blake2b(digest_size=8)).update(b"%d %d\n" % (below, leaf))
                seen.update((host, element, None, int.from_bytes(h.digest(), "little", signed=True), story) for element, h in holds.items())
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*seen) if seen else [[]] * 5, schema, strict=True)], schema=schema)

    found = pages.select(host_of("url").alias("host"), "html").mapInArrow(run, "host string, element long, text long, holds long, story long")
    return found.distinct().groupBy("host", "element", "text", "holds").agg(F.count("*").alias("n"))


def unimportant(tree: DataFrame, least_pages: int, least_importance: float, most_share: float) -> DataFrame:
    """(host, dull): the host's elements, and texts in elements, of low importance.

    Importance is the entropy of what the element holds over its m pages, to the
    base m: 0 where all pages agree, 1 where no two do. A text in it is judged by
    the share of these pages that repeat it, whatever their number. Elements seen
    on fewer than ``least_pages`` pages are important.
    """
    m = F.sum("n")
    entropy = F.log(m) - F.sum(F.col("n") * F.log("n")) / m
    by_element = tree.where("text is null").groupBy("host", "element").agg(m.alias("m"), (entropy / F.log(m)).alias("importance")).where(F.col("m") >= least_pages)
    # A text on fewer pages is important whatever m is.
    often = tree.where(F.col("text").isNotNull() & (F.col("n") >= most_share * least_pages)).select("host", "element", "text", "n")
    texts = often.join(by_element, ["host", "element"]).where(F.col("n") >= most_share * F.col("m"))
    low = by_element.where(F.col("importance") < least_importance).select("host", "element", F.lit(None).cast("long").alias("text"))
    return low.unionByName(texts.select("host", "element", "text")).groupBy("host").agg(F.collect_list(F.struct("element", "text")).alias("dull"))


def is_heading(path: tuple[str, ...]) -> bool:
    return bool(path) and path[-1].split(" ", 1)[0] in HEADINGS


def important_blocks(blocks: list[tuple[tuple[str, ...], str]], branches: set[int], texts: set[tuple[int, int]], elements: Callable = elements) -> list:
    """The blocks outside unimportant branches that are no unimportant texts themselves.

    A heading that is unimportant by itself goes only if the next text goes too.
    """
    kept, follows = [], False
    for path, text in reversed(blocks):
        ids, heading = elements(path), is_heading(path)
        stays = branches.isdisjoint(ids[:-1] if heading else ids)
        if stays and ((ids or (0,))[-1], number(text)) in texts or heading and ids[-1] in branches:
            stays = stays and heading and follows
        if stays:
            kept.append((path, text))
        if not heading:
            follows = stays
    return kept[::-1]


def main_text(
    pages: DataFrame, keeps: list[str] | None = None, least_pages: int = 8, least_importance: float = 0.3, most_share: float = 0.5
) -> DataFrame:
    """The main text of each page and its length in code points.

    ``pages`` has url and html. Elements and texts of low importance and side
    elements are removed, within article and main elements and outside them.
    Blocks are joined by an empty line. A null or empty page has an empty text.
    Returns the columns ``keeps`` (default all; those named like a result are
    replaced).
    """
    spark = pages.sparkSession
    keeps = pages.columns if keeps is None else keeps
    stored = new_run_dir(spark, "site-style")
    tree = materialize(style_tree(pages))
    unimportant(tree, least_pages, least_importance, most_share).write.parquet(stored)
    # The stored table has a known size: Spark broadcasts it if small and shuffles otherwise.
    host, low = unused(pages, "_host"), unused(pages, "_dull")
    dull = spark.read.parquet(stored).select(F.col("host").alias(host), F.col("dull").alias(low))
    joined = pages.withColumn(host, host_of("url")).join(dull, host, "left")

    def make() -> Callable:
        numbers, is_side, words = (lru_cache(PATHS)(f) for f in (elements, side_element, side_words))

        def run(sources: list, dull: list) -> list[list]:
            out = []
            for source, low in zip(sources, dull, strict=True):
                branches = {d["element"] for d in low or () if d["text"] is None}
                texts = {(d["element"], d["text"]) for d in low or () if d["text"] is not None}
                blocks = important_blocks(read_page(source).blocks, branches, texts, numbers)
                out.append("\n\n".join(without_sides(blocks, is_side, words)))
            return [out, [len(t) for t in out]]

        return run

    return append_results(joined, make, RESULT, ["html", low], keeps)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"), ["page_id", "url"])
