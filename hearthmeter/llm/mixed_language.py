"""Language identification of mixed-language texts.

Each word gets a score for each language from the byte trigrams it holds. The
writing systems that a language is seen to use narrow the candidates of a word.
Viterbi decoding with a penalty for each change of language then labels spans
of words, and the language with the most letters in its spans names the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter.llm.batches import append_results
from hearthmeter.llm.words import Words, buffers

BUCKETS = 1 << 15
LETTER = re.compile(r"[^\W\d_]")
#: First code point of each range of writing systems (Latin and others below 0x370, Greek, Cyrillic, Armenian,
#: Hebrew, Arabic, Indic, other South-East Asian, Hangul jamo and other, kana, Han, Hangul, rest).
RANGES = [0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x1100, 0x3040, 0x3100, 0xAC00, 0xD800]
RESULT = "lang_pred string, score double, n_spans int, langs array<string>"


def trigrams(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each byte the bucket of the trigram that ends there, and for each word its writing system."""
    b = part.data.astype(np.int64)
    before = np.concatenate([[10, 10], b])
    before[before < 33] = 32
    bucket = ((before[:-2] * 65599 + before[1:-1]) * 65599 + before[2:]) * 0x9E3779B1 >> 13 & BUCKETS - 1
    nxt = np.concatenate([b[1:], [0, 0]])
    point = np.where(b < 0x80, b, np.where(b < 0xC0, 0, np.where(b < 0xE0, (b & 31) << 6 | nxt[:-1] & 63, (b & 15) << 12 | (nxt[:-1] & 63) << 6 | nxt[1:] & 63)))
    point[b >= 0xF0] = 0x3200
    system = np.searchsorted(RANGES, point, "right") - 1
    return bucket, np.maximum.reduceat(system, part.start) if len(part.start) else system[:0]


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """(lang, feature, n): trigram buckets, and after them writing systems of words, over whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts = [(t or "").lower() for t in batch.column("text").to_pylist()]
            langs = np.array(batch.column("lang").to_pylist(), object)
            for part in buffers(texts):
                bucket, system = trigrams(part)
                own = langs[part.first : part.first + part.count]
                inside = np.zeros(len(part.data) + 1, np.int64)
                inside[part.start] += 1
                inside[part.end] -= 1
                word_byte = np.cumsum(inside)[:-1] > 0
                owner = np.repeat(np.arange(part.count), np.diff(part.bounds))
                for lang in set(own):
                    mine = own == lang
                    n = np.bincount(bucket[word_byte & mine[owner]], minlength=BUCKETS + len(RANGES))
                    n[BUCKETS:] += np.bincount(system[mine[part.text]], minlength=len(RANGES))
                    totals[lang] = totals.get(lang, 0) + n
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "feature", "n"])

    counted = labelled.where("lang is not null and text is not null").select("text", "lang").mapInArrow(run, "lang string, feature long, n long")
    return counted.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame, rare: float = 0.001) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log-odds of each trigram bucket by language, and a bar on writing systems a language lacks.

    What reaches the driver is bounded by languages x buckets, whatever the
    number of texts. A writing system with under ``rare`` of a language's words
    is no candidate for it, unless no language has more.
    """
    counts = count_trigrams(labelled).toArrow().to_pydict()
    langs = sorted(set(counts["lang"]))
    if not langs:
        return [], np.zeros((BUCKETS, 0)), np.zeros((len(RANGES), 0))
    table = np.zeros((BUCKETS + len(RANGES), len(langs)))
    table[counts["feature"], [langs.index(x) for x in counts["lang"]]] = counts["n"]
    grams, systems = table[:BUCKETS] + 0.5, table[BUCKETS:]
    odds = np.log(grams / grams.sum(0))
    share = systems / np.maximum(1, systems.sum(0))
    bar = np.where((share < rare) & (share < share.max(1, keepdims=True)), -50.0, 0.0)
    return langs, (odds - odds.mean(1, keepdims=True)).astype(np.float32), bar


def spans(score: np.ndarray, length: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word when a change between neighbours costs ``penalty``.

    ``score``: a row for each word, texts one after another; ``length``: words
    of each text. All texts advance together, longest first.
    """
    order = np.argsort(-length, kind="stable")
    begin = (np.cumsum(length) - length)[order]
    longest = int(length.max(initial=0))
    active = np.searchsorted(-length[order], -np.arange(longest), "left")
    back = np.zeros(score.shape, np.int16)
    own = np.arange(score.shape[1], dtype=np.int16)
    best = np.zeros((len(length), score.shape[1]), score.dtype)
    for t in range(longest):
        n = active[t]
        held, at = best[:n], begin[:n] + t
        top = held.argmax(1)
        peak = held[np.arange(n), top][:, None] - penalty
        stay = held >= peak
        back[at] = np.where(stay, own, top[:, None])
        best[:n] = np.where(stay, held, peak) + score[at]
    label = np.zeros(len(score), np.int16)
    now = best.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        label[at] = now[:n]
        now[:n] = back[at, now[:n]]
    return label


def identify(
    documents: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], keeps: list[str] | None = None, penalty: float = 6.0
) -> DataFrame:
    """Name the main language of each text.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or nothing was learned; otherwise the language whose spans hold the
    most bytes of words (ties: the first in sorted order) and ``score`` is
    their share. ``langs`` lists the languages of the spans by that share.
    """
    langs, odds, bar = model

    def make() -> Callable:
        def run(texts: list[str | None]) -> list[list]:
            names, shares, changes, lists = [], [], [], []
            for part in buffers([(t or "").lower() for t in texts]):
                bucket, system = trigrams(part)
                score = np.zeros((len(part.start), len(langs)), np.float32)
                for k in range(len(langs)):
                    total = np.concatenate([[0], np.cumsum(odds[bucket, k], dtype=np.float64)])
                    score[:, k] = total[part.end] - total[part.start] + bar[system, k]
                n = part.per_text()
                label = spans(score, n, penalty)
                width = np.bincount(part.text.astype(np.int64) * len(langs) + label, part.end - part.start, part.count * len(langs)).reshape(-1, len(langs))
                new = np.concatenate([[True], (label[1:] != label[:-1]) | (part.text[1:] != part.text[:-1])])[: len(label)]
                count = np.bincount(part.text[new], minlength=part.count)
                for i in range(part.count):
                    if not LETTER.search(texts[part.first + i] or ""):
                        found = ("und", 0.0, 0, [])
                    else:
                        by = np.argsort(-width[i], kind="stable")
                        found = (langs[by[0]], width[i, by[0]] / width[i].sum(), count[i], [langs[k] for k in by if width[i, k]])
                    for column, value in zip((names, shares, changes, lists), found, strict=True):
                        column.append(value)
            return [names, shares, changes, lists]

        def nothing(texts: list[str | None]) -> list[list]:
            return [["und"] * len(texts), [0.0] * len(texts), [0] * len(texts), [[]] * len(texts)]

        return run if langs else nothing

    return append_results(documents, make, RESULT, ["text"], keeps)


def held_out(doc_id: str | Column) -> Column:
    """The third of the documents that takes no part in learning, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out("doc_id"))
    return identify(documents, learn(documents.where("not held_out")), ["doc_id", "held_out"])
