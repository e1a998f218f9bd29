"""Token archive: ids of texts in order, compressed by a grammar that allows random access.

Re-Pair compression replaces frequent pairs of neighbouring ids by new symbols,
over and over. A shard holds its rules, the number of ids each symbol expands
to, the remaining sequence and where each document starts, so one document can
be decoded without the rest.

A shard is one binary value: a header of eight numbers, then the rules, the
documents' ids and lengths, and the sequence (little-endian).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmeter.llm.token_ids import default_tokenizer, shared_encoder
from hearthmeter.session import new_run_dir

MAGIC = 0x52504149
TABLE = 1 << 20
END = np.zeros(1, "<u4").tobytes()


def apart(found: np.ndarray) -> np.ndarray:
    """Of positions in ascending order, marks every other one of each run of neighbours, from its first on."""
    new = np.concatenate([[True], np.diff(found) > 1])
    place = np.arange(len(found))
    return (place - np.maximum.accumulate(place * new)) & 1 == 0


def compress(ids: np.ndarray, first_symbol: int, rounds: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(rules, sequence): rule k says which two symbols ``first_symbol + k`` stands for.

    Every round counts pairs and replaces, from left to right, those that occur
    ``least`` times or more. Pairs are counted in hashed cells; of those that
    share a cell the last one seen is counted, the others wait for a later
    round. A pair once found rare stays so, as new neighbours always include a
    new symbol; later rounds count only pairs that waited or are new. It ends
    after ``rounds`` or when no pair is frequent.
    """
    sequence, rules = ids.astype(np.uint32), []
    waiting = np.ones(len(sequence), bool)
    symbol = first_symbol
    for _ in range(rounds):
        at = np.flatnonzero(waiting[:-1])
        pair = sequence[at].astype(np.uint64) << np.uint64(32) | sequence[at + 1]
        cell = (pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).view(np.int64)
        holder = np.zeros(TABLE, np.uint64)
        holder[cell] = pair
        counted = holder[cell] == pair
        frequent = np.bincount(cell[counted], minlength=TABLE) >= least
        chosen = np.flatnonzero(frequent)
        if not len(chosen):
            break
        waiting[at[counted]] = False
        name = np.zeros(TABLE, np.uint32)
        name[chosen] = symbol + np.arange(len(chosen), dtype=np.uint32)
        found = np.flatnonzero(frequent[cell] & counted)
        found = found[apart(at[found])]
        at, new = at[found], name[cell[found]]
        rules.append(np.stack([holder[chosen] >> np.uint64(32), holder[chosen] & np.uint64(0xFFFFFFFF)], 1).astype("<u4"))
        sequence[at] = new
        waiting[at] = waiting[np.maximum(at - 1, 0)] = True
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence, waiting = sequence[keep], waiting[keep]
        symbol += len(chosen)
    return (np.concatenate(rules) if rules else np.zeros((0, 2), "<u4")), sequence


def widths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule's symbol expands to."""
    out = np.ones(first_symbol + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        out[first_symbol + k] = out[a] + out[b]
    return out[first_symbol:]


def expand(sequence: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that a sequence stands for."""
    while (compound := sequence >= first_symbol).any():
        out = np.repeat(sequence, 1 + compound)
        at = np.flatnonzero(compound) + np.arange(compound.sum())
        rule = rules[sequence[compound] - first_symbol]
        out[at], out[at + 1] = rule[:, 0], rule[:, 1]
        sequence = out
    return sequence


def write_shard(docs: list[int | None], parts: list[bytes], first_symbol: int, rounds: int, least: int) -> bytes:
    """A shard of documents' ids, in the order given. A null document id is written as the least number."""
    ids = np.frombuffer(b"".join(parts), "<u4")
    rules, sequence = compress(ids, first_symbol, rounds, least)
    wide = 4 if first_symbol + len(rules) > 65536 else 2
    header = np.array([MAGIC, len(docs), len(ids), first_symbol, len(rules), len(sequence), wide, 0], "<i8")
    names = np.array([-(1 << 63) if d is None else d for d in docs], "<i8")
    lengths = np.array([len(p) // 4 for p in parts], "<i8")
    return b"".join(x.tobytes() for x in (header, rules, widths(rules, first_symbol).astype("<i8"), names, lengths, sequence.astype(f"<u{wide}")))


class Shard:
    """Read documents from a shard's binary value."""

    def __init__(self, data: bytes):
        magic, docs, self.size, self.first, n_rules, length, wide, _ = np.frombuffer(data, "<i8", 8).tolist()
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = 64
        self.rules = np.frombuffer(data, "<u4", 2 * n_rules, at).reshape(-1, 2)
        self.widths = np.frombuffer(data, "<i8", n_rules, at := at + 8 * n_rules)
        self.docs = np.frombuffer(data, "<i8", docs, at := at + 8 * n_rules)
        self.lengths = np.frombuffer(data, "<i8", docs, at := at + 8 * docs)
        self.sequence = np.frombuffer(data, f"<u{wide}", length, at + 8 * docs).astype(np.uint32)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        # What every symbol stands for, one after the other: first the plain ids, then the rules.
        plain = np.arange(self.first, dtype=np.uint32)
        self.pool = np.concatenate([plain, expand(self.first + np.arange(n_rules, dtype=np.uint32), self.rules, self.first)])
        self.width = np.concatenate([np.ones(self.first, np.int64), self.widths])
        self.place = np.cumsum(self.width) - self.width
        self.ends = np.cumsum(self.width[self.sequence])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard, by looking up only the symbols that hold them."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(self.ends, start, "right"), np.searchsorted(self.ends, stop, "left")
        before = self.ends[a - 1] if a else 0
        symbols = self.sequence[a : b + 1]
        shift = self.place[symbols] - (self.ends[a : b + 1] - self.width[symbols])
        found = self.pool[np.repeat(shift, self.width[symbols]) + np.arange(before, self.ends[b])]
        return found[start - before : stop - before]

    def document(self, k: int) -> np.ndarray:
        return self.ids(self.starts[k], self.starts[k + 1])


def write_archive(
    documents: DataFrame, path: str, tokenizer: str | None = None, shard_ids: int = 1 << 21, rounds: int = 6, least: int = 64
) -> None:
    """Write the ids of every text, each with id 0 at its end, as shards in ascending order of doc_id.

    ``documents`` has doc_id (integer) and text; a null text has no ids but its
    end. ``path``, a new folder that all executors reach, gets a table of
    (part, shard, n_ids, data); a shard holds about ``shard_ids`` ids and at
    least one document. ``tokenizer`` defaults to a file in TOKENIZER_DIR.
    """
    tokenizer, job = tokenizer or default_tokenizer(), uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with shared_encoder(tokenizer, job) as encoder:
            part, shard, docs, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

            def out() -> pa.RecordBatch:
                data = write_shard(docs, parts, len(encoder.width), rounds, least)
                return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([shard]), pa.array([size]), pa.array([data], pa.binary())], ["part", "shard", "n_ids", "data"])

            for batch in batches:
                for at in range(0, len(batch), 500):
                    here = batch.slice(at, 500)
                    for doc, ids in zip(here.column("doc_id").to_pylist(), encoder.encode(here.column("text").to_pylist()), strict=True):
                        docs.append(doc)
                        parts.append(ids + END)
                        size += len(ids) // 4 + 1
                        if size >= shard_ids:
                            yield out()
                            shard, docs, parts, size = shard + 1, [], [], 0
            if docs:
                yield out()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "part long, shard long, n_ids long, data binary").write.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document, as decoded: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. Only the shards' sizes
    are summed in one place.
    """
    shards = spark.read.parquet(path)
    before = F.sum("n_ids").over(Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("part", "shard", "n_ids").select("part", "shard", F.coalesce(before, F.lit(0)).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, data in zip(*(batch.column(c) for c in ("part", "shard", "data")), strict=True):
                shard = Shard(data.as_py())
                ids = shard.ids(0, shard.size).astype("<u4").tobytes()
                cuts = (4 * shard.starts).tolist()
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
                n = len(crc)
                docs = pa.array(shard.docs, mask=shard.docs == -(1 << 63))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * n), pa.array([number.as_py()] * n), docs, pa.array(shard.starts[:-1]), pa.array(shard.lengths), pa.array(crc, pa.int64())],
                    ["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    decoded = shards.select("part", "shard", "data").mapInArrow(run, "part long, shard long, doc_id long, start long, n_tokens long, ids_crc32 long")
    found = decoded.join(offsets, ["part", "shard"])
    return found.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def archive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to a token archive and describe it as read back."""
    path = new_run_dir(spark, "token-archive")
    write_archive(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_archive(spark, path)
