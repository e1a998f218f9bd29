"""Sentence pieces with their place in the source text, and text from pieces.

A piece model normalises a text before cutting it: its compiled character map
names strings and what stands for them, and the longest one that fits is
replaced. Here every normalised character remembers the source bytes it came
from, so that each piece leads back to a span of the original text.
"""

from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from hearthmeter.llm.batches import append_results

SPACE, MARK = ord(" "), ord("▁")
#: Changed strings held before the memory of them is cleared.
MOST_CHANGES = 1 << 18
#: Words held before the memory of them is cleared.
MOST_WORDS = 1 << 20
#: Marks and the characters up to the next mark.
WORD = re.compile("▁+[^▁]*|[^▁]+")
#: Texts whose pieces are held at a time.
TEXTS = 256


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_character_map(compiled: bytes) -> dict[str, str]:
    """The strings that a compiled character map replaces, and their replacements.

    It holds the size of a trie, the trie as a double array of 32-bit units, and
    the replacements, each ended by a zero byte. A unit has its incoming byte in
    the lowest 8 bits, then a flag for a value, then the way to its children.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :]

    def children(at: np.ndarray) -> np.ndarray:
        return at ^ units[at] >> 10 << ((units[at] & 1 << 9) >> 6)

    found, keys, base = {}, [b""], children(np.zeros(1, np.int64))
    while len(base):
        places = base[:, None] ^ np.arange(1, 256)
        inside = places < len(units)
        parent, byte = np.nonzero(inside & (units[np.where(inside, places, 0)] & (1 << 31 | 0xFF) == np.arange(1, 256)))
        at = places[parent, byte]
        keys = [keys[p] + bytes([b + 1]) for p, b in zip(parent.tolist(), byte.tolist(), strict=True)]
        base = children(at)
        for k in np.flatnonzero(units[at] >> 8 & 1).tolist():
            start = int(units[base[k]] & (1 << 31) - 1)
            found[keys[k].decode()] = texts[start : texts.index(b"\0", start)].decode()
    return found


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def byte_widths(points: np.ndarray) -> np.ndarray:
    """Bytes of each character in UTF-8."""
    return 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)


class Normalizer:
    """Normalise texts as a piece model's settings say, and keep the source place of every byte."""

    def __init__(self, settings: sentencepiece_model_pb2.NormalizerSpec, mark_last: bool = False, fixed: tuple[str, ...] = ()):
        """``fixed`` strings are never replaced; ``mark_last`` puts the mark for a space after the text, not before it."""
        self.settings, self.mark_last = settings, mark_last
        self.changes = {**read_character_map(settings.precompiled_charsmap), **{f: f for f in fixed}}
        self.longest = max(map(len, self.changes), default=0)
        # A string to replace is one of these characters, or any character and then only these.
        self.telling = np.zeros(0x110000 if self.changes else 0, bool)
        self.telling[code_points("".join(s[1:] or s for s in self.changes))] = True
        self.known: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def _replace(self, part: str) -> tuple[np.ndarray, np.ndarray]:
        """(characters, source byte of each) of a part of a text, by the longest string that fits at each place."""
        points, source, at, byte = [], [], 0, 0
        while at < len(part):
            size = next((n for n in range(min(self.longest, len(part) - at), 0, -1) if part[at : at + n] in self.changes), 1)
            old = part[at : at + size]
            new = self.changes.get(old, old)
            points.extend(map(ord, new))
            source.extend([byte] * len(new))
            at, byte = at + size, byte + len(old.encode("utf-8", "surrogatepass"))
        return np.array(points, np.uint32), np.array(source, np.int64)

    def _mapped(self, text: str, points: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text's characters and their source bytes after replacement."""
        if not self.changes:
            return points, source
        edges = np.flatnonzero(np.diff(np.concatenate([[False], self.telling[points], [False]])))
        parts, done = [], 0
        for start, stop in zip(np.maximum(edges[::2] - 1, 0).tolist(), edges[1::2].tolist(), strict=True):
            old = text[start:stop]
            if old not in self.known:
                if len(self.known) > MOST_CHANGES:
                    self.known.clear()
                self.known[old] = self._replace(old)
            new, offset = self.known[old]
            parts += [(points[done:start], source[done:start]), (new, source[start] + offset)]
            done = stop
        parts.append((points[done:], source[done:]))
        return np.concatenate([p for p, _ in parts]), np.concatenate([s for _, s in parts])

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """(normalised text, source byte at which each of its bytes and its end stand)."""
        points = code_points(text)
        ends = np.cumsum(byte_widths(points))
        end = int(ends[-1]) if len(ends) else 0
        points, source = self._mapped(text, points, np.concatenate([[0], ends[:-1]]).astype(np.int64))
        mark = MARK if self.settings.escape_whitespaces else SPACE
        if self.settings.remove_extra_whitespaces:
            space = points == SPACE
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            points, source = points[keep], source[keep]
        if not len(points):
            return "", np.zeros(1, np.int64)
        if self.settings.add_dummy_prefix and not self.mark_last:
            points, source = np.insert(points, 0, SPACE), np.insert(source, 0, source[0])
        points = np.where(points == SPACE, mark, points)
        if self.settings.remove_extra_whitespaces and points[-1] == mark:
            size = int(np.flatnonzero(points != mark).max(initial=-1)) + 1
            points, source, end = points[:size], source[:size], int(source[size])
        if self.settings.add_dummy_prefix and self.mark_last:
            points, source = np.append(points, mark), np.append(source, end)
        return points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass"), np.append(np.repeat(source, byte_widths(points)), end)


class PieceEncoder:
    """Encode texts with a model file of the sentencepiece library."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        fixed = tuple(p.piece for p in model.pieces if p.type == kinds.USER_DEFINED)
        settings = sentencepiece_model_pb2.NormalizerSpec()
        settings.CopyFrom(model.normalizer_spec)
        self.normalizer = Normalizer(settings, model.trainer_spec.treat_whitespace_as_suffix, fixed)
        # Bytes that each piece covers in the normalised text; 0 where only the text can tell.
        self.width = np.array([{kinds.BYTE: 1, kinds.UNKNOWN: 0}.get(p.type, len(p.piece.encode())) for p in model.pieces])
        plain = sentencepiece_model_pb2.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False)
        model.normalizer_spec.CopyFrom(plain)
        self.cutter = SentencePieceProcessor(model_proto=model.SerializeToString())

        # Without pieces that run on over a mark, words are cut alike wherever they stand.
        self.by_word = not any("▁" in p.piece.lstrip("▁") for p in model.pieces)
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of normalised texts; every distinct word is cut once."""
        if not self.by_word:
            return [self.cutter.EncodeAsNumpy(t) for t in texts]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        words = [WORD.findall(t) for t in texts]
        new = list(set().union(*words).difference(self.known))
        self.known.update((w, np.array(ids, "<i4").tobytes()) for w, ids in zip(new, self.cutter.encode(new), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), "<i4") for w in words]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, first source byte, source byte after the last) of each text's pieces; null is empty.

        Where one character becomes several pieces, all but the last have an empty span.
        """
        normal = [self.normalizer.normalize(t or "") for t in texts]
        found = []
        for ids, (text, source) in zip(self._ids([t for t, _ in normal]), normal, strict=True):
            width = self.width[ids]
            if not width.all():
                ids, pieces = self.cutter.EncodeAsNumpy(text), self.cutter.encode(text, out_type=str)
                width = np.where(self.width[ids] > 0, self.width[ids], [len(p.encode()) for p in pieces])
            places = source[np.concatenate([[0], np.cumsum(width)])].astype(np.int32)
            found.append((ids, places[:-1], places[1:]))
        return found


def encode_texts(frame: DataFrame, model: str | None = None) -> DataFrame:
    """``frame`` (with a column text) and its pieces: ids, and their spans ``begins`` to ``ends`` in the text's UTF-8 bytes.

    No begin or end ids are added. A null or empty text has no pieces. A column
    of ``frame`` named like a result is replaced. ``model`` is a file that every
    executor has; it defaults to one in TOKENIZER_DIR.
    """
    path = model or default_model()

    def make():
        encoder = PieceEncoder(path)
        return lambda texts: list(zip(*encoder.encode(texts), strict=True)) or [[], [], []]

    return append_results(frame, make, "ids array<int>, begins array<int>, ends array<int>", ["text"], rows=TEXTS)


def decode_pieces(frame: DataFrame, model: str | None = None) -> DataFrame:
    """``frame`` (with a column ids) and the text that the ids stand for, as ``decoded``; null ids give an empty one."""
    path = model or default_model()

    def make():
        processor = SentencePieceProcessor(model_file=path)
        return lambda ids: [[processor.decode(i or []) for i in ids]]

    return append_results(frame, make, "decoded string", ["ids"], rows=TEXTS)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    pieces = encode_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    found = decode_pieces(pieces.select("doc_id", "ids"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
