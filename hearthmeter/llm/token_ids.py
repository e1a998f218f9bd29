"""Token ids of whole texts, with every distinct word encoded once a process and job."""

from __future__ import annotations

import os
import string
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import repeat
from threading import Timer
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space before a space: there, words can't be encoded apart.
ENTANGLED = r"[\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "
#: A letter or digit at the end: marks after it always start a new token.
ENDS_PLAIN = "[0-9A-Za-zÀ-ÖØ-öø-ɏА-я]$"
#: Words held before the memory of them is cleared.
MOST_WORDS = 1 << 20
BATCH = 400
#: Seconds without a task after which a process drops its encoder.
IDLE = 3.0


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def cut_marks(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words without the punctuation marks after their last letter or digit, and those marks."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    cut = pc.and_(pc.less(pc.binary_length(stems), pc.binary_length(words)), pc.match_substring_regex(stems, ENDS_PLAIN))
    marked, length = strings(words.filter(cut)), pc.utf8_length(stems.filter(cut)).to_numpy().tolist()
    marks = np.full(len(words), "", object)
    marks[cut.to_numpy(zero_copy_only=False)] = [w[n:] for w, n in zip(marked, length, strict=True)]
    return pc.if_else(cut, stems, words), pa.array(marks, pa.large_string())


class WordEncoder:
    """Encode texts with a byte-level tokenizer file of the tokenizers library.

    Such a tokenizer never joins the end of a word and the space after it in one
    token, so a text's ids are those of its first word and of every further
    word with the space before it. Nor does it join a letter or digit and a
    punctuation mark, so a word and the marks that close it are encoded apart,
    and "word", "word," and "word." share their ids. Texts where white space
    other than that one space comes before a space, or that hold one of the
    tokenizer's added tokens, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # A token is written with one character for each of its bytes.
        self.width[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        """Known words have numbers; the ids of all of them stand in one array, in that order."""
        self.known: dict[str, int] = {}
        self.pool, self.length = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        """Encode many words as one text and cut its ids where the words' bytes end.

        White space at either end of a word would mix with the space between
        two words, so such words, and the empty one, are texts of their own.
        """
        size = pc.binary_length(words)
        plain = pc.and_(pc.greater(size, 0), pc.equal(size, pc.binary_length(pc.utf8_trim_whitespace(words))))
        alone, joined = strings(words.filter(pc.invert(plain))), strings(words.filter(plain))
        texts = [*alone, *(" ".join(joined[i : i + BATCH]) for i in range(0, len(joined), BATCH))]
        ids = np.concatenate(self._ids([" " + t for t in texts]))
        ends = np.cumsum(np.concatenate([size.filter(pc.invert(plain)), size.filter(plain)]) + 1)
        cuts = np.searchsorted(np.cumsum(self.width[ids]), ends) + 1
        self.known.update(zip(alone + joined, range(len(self.known), len(self.known) + len(words))))
        self.pool, self.length = np.concatenate([self.pool, ids]), np.concatenate([self.length, np.diff(cuts, prepend=0)])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The numbers of distinct words, which are learned if they are new."""
        names = strings(words)
        numbers = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            self._learn(words.take(pa.array(new)))
            numbers[new] = [self.known[names[i]] for i in new.tolist()]
        return numbers

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null is empty.

        Arrow splits the texts and numbers their distinct words, so Python
        handles each distinct word once and numpy puts the ids in order.
        """
        if not texts:
            return []
        if len(self.known) > MOST_WORDS:
            self._forget()
        texts = [t or "" for t in texts]
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, ENTANGLED)
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(column, token))
        split = pc.split_pattern(pc.if_else(whole, "", column), " ")
        first = split.offsets.to_numpy()[:-1]
        numbered = split.values.dictionary_encode()
        stems, marks = (part.dictionary_encode() for part in cut_marks(numbered.dictionary))
        stem = self._numbers(stems.dictionary)[stems.indices.to_numpy()]
        # A text's first word has no space before it, so its ids are its own; a text encoded whole has no other.
        heads = [t if w else t.partition(" ")[0] for t, w in zip(texts, whole.to_pylist(), strict=True)]
        apart = self._ids(["", *strings(marks.dictionary), *heads])
        pool, length = np.concatenate([self.pool, *apart]), np.concatenate([self.length, [*map(len, apart)]])
        none = len(self.length)
        # Every word is two pieces of the pool: itself and the marks that close it.
        piece = np.stack([stem, none + 1 + marks.indices.to_numpy()], 1)[numbered.indices.to_numpy()]
        piece[first, 0] = none + 1 + len(marks.dictionary) + np.arange(len(texts))
        piece[first, 1] = none
        piece = piece.ravel()
        size = length[piece]
        end = np.cumsum(size)
        ids = pool[np.repeat((np.cumsum(length) - length)[piece] - (end - size), size) + np.arange(end[-1])].tobytes()
        cuts = (4 * np.append((end - size)[2 * first], end[-1])).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


@contextmanager
def shared_encoder(path: str, job: str) -> Iterator[WordEncoder]:
    """One encoder for all tasks of a job in this Python process; another job starts without its words.

    Each task gets its own copy of this module's functions, so the encoder is
    held where all of them find it: in a module made for it in the process. The
    process outlives the job, so the encoder goes once no task has used it for
    ``IDLE`` seconds, and leaves its memory to the jobs that follow.
    """
    held = vars(sys.modules.setdefault("word_encoder_of_process", ModuleType("word_encoder_of_process")))
    leaving, (last, encoder) = held.get("leaving"), held.get("encoder", (None, None))
    if leaving:
        leaving.cancel()
    if last != (path, job):
        encoder = None  # frees the words of the last job first
        held.clear()
        encoder = WordEncoder(path)
    held["encoder"] = (path, job), encoder
    try:
        yield encoder
    finally:
        pa.default_memory_pool().release_unused()
        held["leaving"] = leaving = Timer(IDLE, held.clear)
        leaving.daemon = True
        leaving.start()
