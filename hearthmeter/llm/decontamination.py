"""Benchmark decontamination: find benchmark passages in texts by Wu-Manber search over words.

The patterns are all runs of ten consecutive words of an item (a shorter item
is one pattern). A text is scanned from left to right: the last two words under
the scanner say how far it may jump without passing the end of an occurrence;
where they allow no jump, the hash bucket of those two words gives the few
patterns that end so, and each is compared with the text word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter.llm.batches import append_results

#: Bytes that belong to words: digits, letters and everything beyond ASCII. Letters become lower case, all else a space.
WORD_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)).lower()
RESULT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>, hits array<struct<start: long, stop: long>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Search:
    """Wu-Manber tables for patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], size: int):
        self.size, self.block, self.patterns = size, min(2, size), patterns
        self.jump: dict = {}
        self.buckets: dict = defaultdict(list)
        for words in patterns:
            for end in range(self.block, size + 1):
                key = words[end - self.block : end]
                self.jump[key] = min(self.jump.get(key, size), size - end)
            self.buckets[words[size - self.block :]].append(words)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(first word, pattern) of every occurrence."""
        jump, size, block = self.jump.get, self.size, self.block
        furthest, end, last = size - block + 1, size, len(words)
        while end <= last:
            key = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            step = jump(key, furthest)
            if not step:
                for pattern in self.buckets[key]:
                    if tuple(words[end - size : end]) == pattern:
                        yield end - size, pattern
                step = 1
            end += step


def patterns_of(items: list[tuple[str | None, str | None]], size: int) -> dict[int, dict[tuple[bytes, ...], set[str]]]:
    """By length, each pattern with the ids of the items that hold it."""
    found: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            found[n][tuple(words[i : i + n])].add(item)
    return {n: dict(p) for n, p in found.items()}


def item_batches(benchmark: DataFrame, most_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in batches of about ``most_bytes`` of text, one batch in the driver at a time."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        held.append((row.item, row.text))
        size += len(row.text or "")
        if size >= most_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def merge(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted stretches of words without overlap."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(hits):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def find_passages(
    documents: DataFrame, benchmark: DataFrame, keeps: list[str] | None = None, size: int = 10, most_bytes: int = 16 << 20
) -> DataFrame:
    """Count the words of each text that lie in an occurrence of a benchmark pattern.

    Words are runs of digits, letters (case of A-Z ignored) and characters
    beyond ASCII; null and empty texts have none. Items without words match
    nothing; an item without an id marks words but isn't listed. Returns the
    columns ``keeps`` (default all; those named like a result are replaced) and
    RESULT. The items travel to executors in batches of ``most_bytes`` of text;
    each further batch is one more pass over the texts, which adds to the
    findings of the passes before it.
    """
    keeps = documents.columns if keeps is None else keeps
    carried = list(dict.fromkeys([*keeps, "text"]))
    out = documents
    for number, items in enumerate(item_batches(benchmark, most_bytes)):
        out = scan(out, patterns_of(items, size), [c for c in carried if c in out.columns], number > 0)
    if out is documents:
        out = scan(documents, {}, carried, False)
    return out.select(*(c for c in keeps if c in out.columns and c.lower() not in RESULT_NAMES), *RESULT_NAMES)


RESULT_NAMES = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items", "hits"]


def scan(documents: DataFrame, patterns: dict, keeps: list[str], again: bool) -> DataFrame:
    """One pass; ``again``: the texts carry the findings of an earlier pass."""
    shared = documents.sparkSession.sparkContext.broadcast(patterns)

    def make() -> Callable:
        searches = [Search(p, n) for n, p in shared.value.items()]

        def run(texts: list, items: list | None = None, hits: list | None = None) -> list[list]:
            rows = []
            for i, text in enumerate(texts):
                words = words_of(text)
                ids = set(items[i]) if again else set()
                found = [(h["start"], h["stop"]) for h in hits[i]] if again else []
                for search in searches:
                    for start, pattern in search.occurrences(words):
                        found.append((start, start + search.size))
                        ids |= search.patterns[pattern]
                names, found = sorted(x for x in ids if x is not None), merge(found)
                n_hit = sum(b - a for a, b in found)
                digest = hashlib.sha256(",".join(names).encode()).hexdigest()
                rows.append((len(words), n_hit, len(names), digest, n_hit > 0, names, [{"start": a, "stop": b} for a, b in found]))
            return [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * len(RESULT_NAMES)

        return run

    return append_results(documents, make, RESULT, ["text", *(["items", "hits"] if again else [])], keeps)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return find_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"])
