"""Near-duplicate texts by bottom-k sketches.

One hash function orders the shingles of every text; a text's sketch is its k
smallest hashes. Inverted lists of the smallest of them bring together texts
that may be alike. Sketches estimate the overlap of those texts, and full
shingle sets confirm it exactly.

No step writes out the pairs of a list. Lists with the same smallest text form
one group; a large group is dealt to blocks, and a block reports each text once,
with the smallest text it is linked to. Equal texts take part as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter.llm.words import buffers
from hearthmeter.session import materialize

#: Hashes in a sketch, and how many of them have inverted lists.
SKETCH, LISTED = 64, 16
#: A list with more texts is common. Common lists serve only texts with many common values.
COMMON = 200
#: Most pairs of alike texts that a step may miss, of all such pairs.
LOSS = 1e-6
#: Texts of a group that are compared at a time.
BLOCK = 512


def least_shared(values: int, percent: int) -> int:
    """How many of their smallest ``values`` hashes two texts share, but for LOSS of the pairs that are alike by ``percent``.

    The worst case is a long text and a part of it: each hash of the whole is in
    the part with that chance.
    """
    p, below = percent / 100, 0.0
    for shared in range(values):
        below += comb(values, shared) * p**shared * (1 - p) ** (values - shared)
        if below > LOSS:
            return shared
    return values


def shingle_sets(texts: list[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    for part in buffers(texts, lower=True):
        n = part.per_text()
        at, h = part.windows(size)
        owner = part.text[at]
        for short in range(1, size):
            if (n == short).any():
                k, more = part.windows(short)
                mine = n[part.text[k]] == short
                owner, h = np.concatenate([owner, part.text[k][mine]]), np.concatenate([h, more[mine]])
        order = np.lexsort((h, owner))
        owner, h = owner[order], h[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
        yield from np.split(h[new], np.cumsum(np.bincount(owner[new], minlength=part.count))[:-1])


def row_key() -> Column:
    """A number for a row's doc_id and text, so that rows without an id or with a repeated one can be told apart."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, key, n_shingles, the digest of the full set, and the sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text").to_pylist(), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()), pa.array([s[:SKETCH].tobytes() for s in sets], pa.binary())],
                ["doc_id", "key", "n_shingles", "digest", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), row_key().alias("key"), "text").mapInArrow(run, "doc_id long, key long, n_shingles long, digest binary, sketch binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share."""
    length = np.array([len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[value]
    owner, inside = np.repeat(np.arange(len(sets)), length), shared[value]
    owner, column = owner[inside], column[inside]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(column, [low, low + 8192])
        block = np.zeros((len(sets), min(8192, int(shared.sum()) - low)), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        out += block @ block.T
    return out


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For each text the first one that it is linked to, directly or through others."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with the same key together, from batches sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def group_links(rows: DataFrame, value: str, sets_of: Callable[[list], list[np.ndarray]], alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(block, doc_id, root) for the texts of each block that are alike another one, by their smallest such text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list] = [[], [], []]
        for group in by_group(batches, "block"):
            if len(group) < 2:
                continue
            docs, places = np.unique(group.column("doc_id").to_numpy(), return_index=True)
            sets = sets_of(group.column(value).take(pa.array(places)).to_pylist())
            linked = alike(overlaps(sets), np.array([len(s) for s in sets], np.float32))
            np.fill_diagonal(linked, False)
            root = smallest_linked(linked)
            at = np.flatnonzero(linked.any(1))
            found[0] += [group.column("block")[0].as_py()] * len(at)
            found[1] += docs[at].tolist()
            found[2] += docs[root[at]].tolist()
            if len(found[0]) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["block", "doc_id", "root"])
                found = [[], [], []]
        if found[0]:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["block", "doc_id", "root"])

    together = rows.select("block", "doc_id", value).repartition("block").sortWithinPartitions("block")
    return together.mapInArrow(run, "block long, doc_id long, root long")


def candidate_blocks(classes: DataFrame, percent: int) -> DataFrame:
    """(block, doc_id): texts to compare with each other, from the inverted lists of sketch values.

    Two alike texts share an uncommon value, or all that they share are common.
    So common lists serve the texts with as many common values as alike texts
    share, which for short texts is ``percent`` of their shingles.
    """
    listed = classes.select("doc_id", F.posexplode(F.sequence(F.lit(0), F.least(F.lit(LISTED), "n_shingles") - 1)).alias("at", "_"), "sketch", "n_shingles")
    entries = listed.select("doc_id", "n_shingles", F.xxhash64(F.substr("sketch", F.col("at") * 8 + 1, F.lit(8))).alias("value"))
    lists = materialize(entries.groupBy("value").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1"))
    members = entries.join(lists, "value")
    often = members.where(F.col("n") > COMMON).groupBy("doc_id", "n_shingles").agg(F.count("*").alias("n_common"))
    often = often.where(F.col("n_common") >= F.least(F.lit(least_shared(LISTED, percent)), F.ceil(F.col("n_shingles") * percent / 100)))
    common = members.where(F.col("n") > COMMON).join(often, "doc_id", "left_semi")
    groups = members.where(F.col("n") <= COMMON).unionByName(common).select("hub", "doc_id").distinct()
    groups = materialize(groups)
    sizes = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = groups.join(sizes, "hub").withColumn("own", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "doc_id")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id): the smallest id that each linked text reaches, by the links (doc_id, root).

    Every round gives each text the smallest label among its neighbours, then
    the label of that label, so long chains take few rounds.
    """
    both = materialize(links.select("doc_id", "root").union(links.select("root", "doc_id")).where("doc_id != root").distinct())
    labels = materialize(both.groupBy("doc_id").agg(F.least(F.min("root"), "doc_id").alias("label")))
    while True:
        near = both.join(labels.select(F.col("doc_id").alias("root"), "label"), "root").groupBy("doc_id").agg(F.min("label").alias("near"))
        lower = labels.join(near, "doc_id").select("doc_id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = lower.select(F.col("doc_id").alias("label"), F.col("label").alias("further"))
        new = materialize(lower.join(jump, "label", "left").select("doc_id", "old", F.least("label", "further").alias("label")))
        labels = new.select("doc_id", "label")
        if new.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component_id")


def text_classes(signed: DataFrame) -> DataFrame:
    """digest, doc_id, key, n_shingles and sketch of the first of each set of equal texts.

    The first has the smallest doc_id. Where no row has one, or another text has
    the same, a number from 2^62 made from the text stands for it.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "n_shingles", "sketch")).alias("first")
    classes = materialize(signed.where("n_shingles > 0").groupBy("digest").agg(first).select("digest", "first.doc_id", "first.key", "first.n_shingles", "first.sketch"))
    shared = classes.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("digest").alias("_owner")).where("n > 1 and doc_id is not null")
    shared = materialize(shared.drop("n"))
    own = F.col("doc_id")
    if not shared.isEmpty():
        classes = classes.join(shared, "doc_id", "left")
        own = F.when(F.coalesce(F.col("_owner") == F.col("digest"), F.lit(True)), own)
    made = F.xxhash64("digest").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return classes.select("digest", F.coalesce(own, made).alias("doc_id"), "key", "n_shingles", "sketch")


def marked_rows(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The columns of ``near_duplicates`` and each row's key."""
    signed = materialize(signatures(documents, size))
    classes = text_classes(signed)
    blocks = candidate_blocks(classes, percent)
    least = least_shared(SKETCH, percent)
    least_estimate = least / (2 * SKETCH - least)

    def estimated(shared: np.ndarray, length: np.ndarray) -> np.ndarray:
        return shared >= least_estimate * (length[:, None] + length[None, :] - shared)

    def exact(shared: np.ndarray, length: np.ndarray) -> np.ndarray:
        return 100 * shared >= percent * (length[:, None] + length[None, :] - shared)

    sketches = blocks.join(classes.select("doc_id", "sketch"), "doc_id")
    candidates = materialize(group_links(sketches, "sketch", lambda rows: [np.frombuffer(r, np.uint64) for r in rows], estimated))
    groups = candidates.select(F.xxhash64("block", "root").alias("block"), "doc_id")
    # Groups with the same texts are read once.
    groups = groups.groupBy("block").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("content")).dropDuplicates(["n", "content"]).select("block").join(groups, "block")
    texts = documents.select(row_key().alias("key"), "text").join(groups.join(classes.select("doc_id", "key"), "doc_id"), "key")
    links = group_links(texts, "text", lambda rows: list(shingle_sets(rows, size)), exact)
    found = components(links)
    of_class = classes.select("digest", F.col("doc_id").alias("_first"), F.col("key").alias("_key")).join(found.withColumnRenamed("doc_id", "_first"), "_first", "left")
    component = F.coalesce("component_id", "_first")
    of_class = of_class.select("digest", component.alias("component_id"), F.when(component == F.col("_first"), F.col("_key")).alias("_key"))
    out = signed.select("doc_id", "key", "n_shingles", "digest").join(of_class, "digest", "left")
    has_words = F.col("n_shingles") > 0
    component = F.when(has_words, F.col("component_id")).otherwise(F.col("doc_id"))
    kept = F.when(has_words, F.coalesce(F.col("key") == F.col("_key"), F.lit(False))).otherwise(True)
    return out.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"), "key")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each text.

    Texts are linked where the shingles they share are ``percent`` of all they
    have; ``component_id`` is the smallest doc_id that links lead to and ``kept``
    marks that text. Words are runs of characters other than ASCII white space;
    the case of A to Z is ignored. A text without words is linked with nothing.
    ``documents`` has integer doc_id and text. Rows without a doc_id take part
    and are kept only where no text alike has one; their group then has a number
    from 2^62. The same goes for a second text under one doc_id. Rows that
    repeat both doc_id and text are marked alike.
    """
    return marked_rows(documents, size, percent).drop("key")


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and which one of each group stays."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
