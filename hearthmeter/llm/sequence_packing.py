"""Best-fit packing of token sequences, improved by a swap-based local search.

Only texts longer than a sequence are cut. Pieces are dealt at random to groups
of bounded size. Each group is packed best-fit from the longest piece on; then
pieces move between underfull sequences, one for one, two for one or one for
nothing, whenever that raises the sum of squared fills. Fuller sequences leave
the others emptier until some are empty.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter.llm.token_ids import default_tokenizer, shared_encoder
from hearthmeter.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(documents: DataFrame, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """Each text's ids with id 0 at its end, in pieces of at most ``size``: all but the first are full."""
    tokenizer, job = tokenizer or default_tokenizer(), uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with shared_encoder(tokenizer, job) as encoder:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    rows = []
                    here = batch.slice(at, 500)
                    for doc, ids in zip(here.column("doc_id").to_pylist(), encoder.encode(here.column("text").to_pylist()), strict=True):
                        ids += bytes(4)
                        n, start, piece = len(ids) // 4, 0, 0
                        while start < n:
                            stop = start + ((n - start - 1) % size + 1 if not piece else size)
                            rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                            start, piece = stop, piece + 1
                    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Pieces by sequence: each goes, longest first, where it leaves the least room."""
    room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms: list[int] = []
    bins: list[list[int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        k = bisect_left(open_rooms, n)
        if k < len(open_rooms):
            left = open_rooms[k]
            b = room[left].pop()
            if not room[left]:
                open_rooms.pop(k)
            bins[b].append(i)
        else:
            left, b = size, len(bins)
            bins.append([i])
        if left - n:
            if not room[left - n]:
                insort(open_rooms, left - n)
            room[left - n].append(b)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, size: int, passes: int = 4) -> list[list[int]]:
    """Local search between underfull sequences.

    A fuller sequence takes from an emptier one: a piece that fits its room
    (move), a longer piece for a shorter one of its own (one for one), or two
    pieces for one (two for one). Each exchange raises the fuller one's fill and
    so the sum of squares. It ends when a pass changes nothing, or after
    ``passes``.
    """
    length = lengths.tolist()
    fill = [sum(length[i] for i in b) for b in bins]

    def exchange(a: int, b: int) -> bool:
        """Raise the fill of ``a`` as far as one exchange with the emptier ``b`` can."""
        room, best, choice = size - fill[a], 0, None
        theirs = sorted((length[i], i) for i in bins[b])
        for gives, mine in [(0, None), *((length[i], i) for i in bins[a])]:
            most = room + gives
            k = bisect_left(theirs, (most + 1, -1)) - 1
            if k >= 0 and theirs[k][0] - gives > best:
                best, choice = theirs[k][0] - gives, (mine, [theirs[k][1]])
            if mine is not None:
                low, high = 0, len(theirs) - 1
                while low < high:
                    total = theirs[low][0] + theirs[high][0]
                    if total > most:
                        high -= 1
                        continue
                    if total - gives > best:
                        best, choice = total - gives, (mine, [theirs[low][1], theirs[high][1]])
                    low += 1
        if not choice or fill[b] - best < 0:
            return False
        mine, taken = choice
        for i in taken:
            bins[b].remove(i)
            bins[a].append(i)
        if mine is not None:
            bins[a].remove(mine)
            bins[b].append(mine)
        fill[a] += best
        fill[b] -= best
        return True

    for _ in range(passes):
        under = sorted((b for b in range(len(bins)) if 0 < fill[b] < size), key=lambda b: -fill[b])
        changed, last = False, len(under) - 1
        for k, a in enumerate(under):
            while last > k and not fill[under[last]]:
                last -= 1
            for b in under[max(k + 1, last - 7) : last + 1][::-1]:
                while fill[a] < size and fill[b] and fill[a] >= fill[b] and exchange(a, b):
                    changed = True
        if not changed:
            break
    return [b for b in bins if b]


def pack(pieces: DataFrame, size: int = 2048, group: int = 40_000) -> DataFrame:
    """Give each piece a sequence and a place in it: sequence_id and offset are added.

    Groups hold about ``group`` pieces whatever their source, so the work is
    even and each group leaves at most a few underfull sequences. Sequence
    numbers are unique but not gapless. An empty table packs to no rows.
    """
    pieces = materialize(pieces)
    groups = max(1, round(pieces.count() / group))

    def run() -> Callable[[pd.DataFrame], pd.DataFrame]:
        def packed(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            bins = improve(best_fit(lengths, size), lengths, size)
            order = np.array([i for b in bins for i in b])
            number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
            out = rows.iloc[order].drop(columns="_group")
            ends = out["length"].cumsum()
            out["sequence_id"] = (int(rows["_group"].iloc[0]) << 32) + number
            begin = (ends - out["length"]).to_numpy()
            first = np.concatenate([[True], np.diff(number) > 0])
            out["offset"] = begin - begin[np.flatnonzero(first)][number]
            return out

        return packed

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(run(), f"{PIECES}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in packed sequences."""
    return pack(cut_pieces(spark.read.parquet(f"{folder}/documents.parquet")))
