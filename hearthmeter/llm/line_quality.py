"""Quality rules: a linear-chain conditional random field marks each line as content or boilerplate.

The field scores a line by simple measures of its text and each pair of
neighbouring lines by their labels. It is trained on texts with a quality
label (every line of a good text counts as content, every line of a bad one as
boilerplate) and Viterbi decoding then labels the lines of any text. A text is
kept when enough of its words lie in content lines and it passes the base
rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmeter.llm.batches import append_results
from hearthmeter.llm.words import buffers

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
FEATURES = 9
#: Lines per training sequence; longer texts are trained on as several sequences.
STRETCH = 16
#: Texts that are measured at a time.
TEXTS = 256
RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_content_lines long, content_share double, base_failed boolean, kept boolean"
)


def line_features(line: bytes, seen: bool) -> tuple[int, list[float]]:
    """The number of words of a line and its measures, each between 0 and 1."""
    words = line.split()
    n, size = len(words), max(1, len(line))
    share = lambda drop: (len(line) - len(line.translate(None, drop))) / size
    return n, [
        1.0, min(1.0, 8 * share(SYMBOLS)), share(CAPITALS), min(1.0, 4 * share(DIGITS)), min(1.0, 8 * share(b"!")),
        1 - len(set(words)) / n if n else 0.0, float(n < 4), float(seen), float(line.rstrip().endswith((b".", b"?", b"!", b'"'))),
    ]


def text_lines(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Words and measures of each line that has a word, and how many repeat an earlier line."""
    counts, rows, seen, repeated = [], [], set(), 0
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        n, row = line_features(line, line in seen)
        if n:
            repeated += line in seen
            seen.add(line)
            counts.append(n)
            rows.append(row)
    return np.array(counts, np.int64), np.array(rows, np.float64).reshape(-1, FEATURES), repeated


def train(sequences: list[np.ndarray], good: list[bool], steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Line weights (content against boilerplate) and 2 x 2 transition scores of greatest likelihood.

    Gradient ascent with momentum on the exact log-likelihood, by the
    forward-backward recursion over all sequences at once. A small quadratic
    penalty keeps the weights finite where the labels separate.
    """
    length = np.array([len(s) for s in sequences])
    x = np.zeros((len(sequences), length.max(), FEATURES))
    for i, s in enumerate(sequences):
        x[i, : len(s)] = s
    real = np.arange(x.shape[1]) < length[:, None]
    y = np.array(good, int)
    observed = np.einsum("btf,bt->f", x, real * y[:, None])
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y, y), length - 1)
    total, weights, moves = real.sum(), np.zeros(FEATURES), np.zeros((2, 2))
    speed_w, speed_m = np.zeros(FEATURES), np.zeros((2, 2))
    for _ in range(steps):
        score = np.stack([np.zeros(real.shape), x @ weights], -1)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, x.shape[1]):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(x.shape[1] - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        norm = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead[..., 1] + behind[..., 1] - norm[:, None]) * real
        joint = ahead[:, :-1, :, None] + moves + (score[:, 1:] + behind[:, 1:])[:, :, None, :] - norm[:, None, None, None]
        expected = (np.exp(joint) * real[:, 1:, None, None]).sum((0, 1))
        speed_w = 0.9 * speed_w + (observed - np.einsum("btf,bt->f", x, chance)) / total - 1e-4 * weights
        speed_m = 0.9 * speed_m + (pairs - expected) / total - 1e-4 * moves
        weights, moves = weights + speed_w, moves + speed_m
    return weights, moves


def decode(rows: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The most likely labels of a sequence of lines: true for content. Ties go to content."""
    (stay0, to1), (to0, stay1) = moves.tolist()
    back, a, b = [], 0.0, 0.0
    for i, s in enumerate((rows @ weights).tolist()):
        if i:
            from0, from1 = b + to0 > a + stay0, b + stay1 >= a + to1
            back.append((from0, from1))
            a, b = (b + to0 if from0 else a + stay0), (b + stay1 if from1 else a + to1) + s
        else:
            b = s
    if not len(rows):
        return np.zeros(0, bool)
    out = [b >= a]
    for step in reversed(back):
        out.append(step[out[-1]])
    return np.array(out[::-1])


def fit_lines(documents: DataFrame, labels: DataFrame, texts: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Train the field on at most ``texts`` labelled texts of each quality, chosen by a hash of their id.

    Only the line measures of those texts reach the driver. Without labelled
    texts of both kinds every line counts as content.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(texts) for q in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def measures() -> Callable:
        return lambda text: [[text_lines(t)[1].astype("<f4").tobytes() for t in text]]

    sequences, good = [], []
    for row in append_results(sample, measures, "lines binary", ["text"], ["doc_id", "quality"]).orderBy("doc_id").collect():
        rows = np.frombuffer(row.lines, "<f4").reshape(-1, FEATURES).astype(float)
        for i in range(0, len(rows), STRETCH):
            sequences.append(rows[i : i + STRETCH])
            good.append(row.quality == 1)
    if len(set(good)) < 2:
        return np.eye(FEATURES)[0], np.zeros((2, 2))
    return train(sequences, good)


def quality_rules(
    documents: DataFrame, model: tuple[np.ndarray, np.ndarray], keeps: list[str] | None = None, least_content: float = 0.5
) -> DataFrame:
    """Measure each text and decide whether to keep it.

    Words are runs of characters other than space and the control characters 9
    to 13. ``base_failed``: under 50 words, or over half of the words lie in
    three-word runs that occur twice or more in the text. ``kept`` also needs
    ``least_content`` of the words in lines that the field marks as content. A
    null or empty text has no words and is not kept. Returns the columns
    ``keeps`` (default all; those named like a result are replaced) and RESULT.
    """
    weights, moves = model

    def measure() -> Callable:
        def run(texts: list[str | None]) -> list[np.ndarray]:
            size = len(texts)
            n_words, chars, symbols, repeats = (np.zeros(size, np.int64) for _ in range(4))
            for part in buffers(texts):
                here = slice(part.first, part.first + part.count)
                owner = np.repeat(np.arange(part.count), np.diff(part.bounds))
                n_words[here] = part.per_text()
                first_byte = ((part.data & 0xC0) != 0x80) & (part.data != 32) & ((part.data < 9) | (part.data > 13))
                chars[here] = np.bincount(owner[first_byte], minlength=part.count)
                symbols[here] = np.bincount(owner[np.isin(part.data, list(SYMBOLS))], minlength=part.count)
                at, run_hash = part.windows(3)
                if len(at):
                    order = np.lexsort((run_hash, part.text[at]))
                    h, t = run_hash[order], part.text[at][order]
                    same = (h[1:] == h[:-1]) & (t[1:] == t[:-1])
                    twice = at[order][np.concatenate([same, [False]]) | np.concatenate([[False], same])]
                    inside = np.zeros(len(part.start), bool)
                    for k in range(3):
                        inside[twice + k] = True
                    repeats[here] = np.bincount(part.text[inside], minlength=part.count)
            duplicates, lines, content, share = (np.zeros(size, t) for t in (np.int64, np.int64, np.int64, float))
            for i, text in enumerate(texts):
                counts, rows, duplicates[i] = text_lines(text)
                marked = decode(rows, weights, moves)
                lines[i], content[i] = len(counts), marked.sum()
                share[i] = counts[marked].sum() / max(1, counts.sum())
            failed = (n_words < 50) | (100 * repeats > 50 * n_words)
            return [n_words, chars, symbols, duplicates, repeats, lines, content, share, failed, ~failed & (share >= least_content)]

        return run

    return append_results(documents, measure, RESULT, ["text"], keeps, TEXTS)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, by a field trained on the table ``labels``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_lines(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules(documents, model, ["doc_id"])
