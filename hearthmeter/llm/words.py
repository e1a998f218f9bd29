"""Words of many texts at once: positions and 64-bit hashes, computed with numpy.

Texts are laid end to end in buffers of about ``BUFFER`` bytes (a longer text
gets a buffer of its own), so memory stays bounded whatever a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BUFFER = 1 << 21
#: Bytes that separate words: space and the control characters 9 to 13.
SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of the texts ``first`` .. ``first + count - 1`` of a batch."""

    first: int
    count: int
    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        n = len(self.data)
        if not n:
            return np.zeros(0, np.uint64)
        power = np.full(n, _BASE, np.uint64)
        power[0] = 1
        np.multiply.accumulate(power, out=power)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_LETTERS[self.data] * power, out=total[1:])
        back = np.full(n, _INVERSE, np.uint64)
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        return mixed((total[self.end] - total[self.start]) * back[self.start])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word's number and the hash of every run of ``size`` words within a text."""
        h = self.hashes()
        if len(h) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[size - 1 :] == self.text[: len(h) - size + 1])
        out = np.zeros(len(at), np.uint64)
        for k in range(size):
            out = mixed(out + np.uint64(k + 1)) + h[at + k]
        return at, mixed(out)


def buffers(texts: list[str | None], spaces: bytes = SPACES, lower: bool = False) -> Iterator[Words]:
    """The batch's texts in order, a buffer at a time; a null text has no words."""
    apart = np.zeros(256, bool)
    apart[list(spaces)] = True
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        held.append(data.lower() if lower else data)
        size += len(data)
        if size >= BUFFER or i == len(texts) - 1:
            data = np.frombuffer(b"\n".join(held) + b"\n", np.uint8)
            bounds = np.cumsum([0] + [len(x) + 1 for x in held])
            edge = np.diff(np.concatenate([[True], apart[data]]).astype(np.int8))
            start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
            text_of = np.searchsorted(bounds, start, "right") - 1
            yield Words(first, len(held), data, bounds, start, end, text_of)
            first, size, held = i + 1, 0, []
