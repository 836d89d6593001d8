"""Document quality from lines: a linear-chain conditional random field labels every line.

Each line is good or bad. Its features are shares of character classes, its length and
whether it repeats, with those of the lines before and after it. Forward-backward marginals,
weighted by line length, give the share of good text; a fitted curve turns that into the
chance that people would call the document good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.llm.samples import labelled_texts
from pagetables.llm.wordhash import SLICE_BYTES, hash_spans, mix, text_slices, utf8_buffer, word_spans


def _class_table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[list(characters)] = 1
    return table


#: Character classes whose share of a line is a feature.
CLASSES = [
    _class_table(bytes(range(0x41, 0x5B))),  # upper case
    _class_table(b"0123456789"),
    _class_table(b" \t"),
    _class_table(b".,;:'\"()-?"),
    _class_table(b"!"),
    _class_table(b"|<>{}[]=/\\_~^`+"),
    _class_table(b"#$%&*@"),
]
STEPS = (0.005, 0.03, 0.08, 0.2, 0.5)
LENGTHS = (4, 16, 64, 256)
#: Features of one line: class shares and the share of doubled words, each against STEPS; length; repeats; a constant.
N_FEATURES = (len(CLASSES) + 1) * len(STEPS) + len(LENGTHS) + 2
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[[0, 9, 10, 11, 12, 13, 32]] = 0


@dataclass
class Lines:
    """Lines of some texts; text i has lines at[i] to at[i + 1]."""

    features: np.ndarray
    lengths: np.ndarray
    at: np.ndarray


@dataclass
class LineModel:
    """weights: towards good, by feature of the line itself, the one before and the one after;
    moves[a, b]: from label a to b (1: good); curve: from the share of good text to the score."""

    weights: np.ndarray
    moves: np.ndarray
    curve: np.ndarray


def _doubled_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Share of each line's words that equal the word before."""
    mapped, begin, end, at = word_spans(text, np.append(starts, len(text)), WORD_BYTES)
    hashes = hash_spans(mapped, begin, end)
    same = np.concatenate([[0], np.cumsum(np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) == 0)])
    first = np.minimum(at[:-1] + 1, at[1:])  # a line's first word has none before
    return (same[at[1:]] - same[first]) / np.maximum(np.diff(at), 1)


def line_features(column: pa.Array) -> Iterator[Lines]:
    """Features of all lines that aren't empty, for one slice of texts after the other."""
    data, offsets = utf8_buffer(column)
    for first, last in text_slices(offsets, SLICE_BYTES // 2):
        own = offsets[first : last + 1] - offsets[first]
        text = data[offsets[first] : offsets[last]]
        if not len(text):
            yield Lines(np.zeros((0, N_FEATURES), np.float32), np.zeros(0, np.int64), np.zeros(last - first + 1, np.int64))
            continue
        breaks = np.flatnonzero(text == 10)
        edges = np.unique(np.concatenate([own, breaks, breaks + 1]))
        starts, ends = edges[:-1], edges[1:]
        size = ends - starts
        shares = np.stack([*(np.add.reduceat(table[text], starts) / size for table in CLASSES), _doubled_words(text, starts, ends)], 1)
        full = text[starts] != 10
        starts, ends, size, shares = starts[full], ends[full], size[full], shares[full]
        at = np.searchsorted(starts, own)
        home = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(at))
        _, where, times = np.unique(mix(hash_spans(text, starts, ends) + home), return_inverse=True, return_counts=True)
        features = np.empty((len(size), N_FEATURES), np.float32)
        features[:, : shares.shape[1] * len(STEPS)] = (shares[:, :, None] > np.array(STEPS)).reshape(len(size), -1)
        features[:, -len(LENGTHS) - 2 : -2] = size[:, None] > np.array(LENGTHS)
        features[:, -2], features[:, -1] = times[where] > 1, 1
        yield Lines(features, size, at)


def _inner(at: np.ndarray) -> np.ndarray:
    """Lines that another line of the same text follows."""
    last = at[1:][np.diff(at) > 0] - 1
    return np.delete(np.arange(at[-1]), last)


def _unary(lines: Lines, weights: np.ndarray) -> np.ndarray:
    own, before, after = (lines.features @ weights).T.astype(np.float64)
    inner = _inner(lines.at)
    own[inner + 1] += before[inner]
    own[inner] += after[inner + 1]
    return own


def _pass_on(odds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log-odds of good at the next line, from those at this one."""
    return np.logaddexp(odds + moves[1, 1], moves[0, 1]) - np.logaddexp(odds + moves[1, 0], moves[0, 0])


def marginals(unary: np.ndarray, at: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds that each line is good, and what its past (itself included) and its future say.

    All texts advance one line at a time, so the loop is as long as the longest text.
    """
    counts = np.diff(at)
    order = np.argsort(-counts, kind="stable")
    first, counts = at[:-1][order], counts[order]
    past, future = unary.astype(np.float64), np.zeros(len(unary))
    for step in range(1, int(counts[0]) if len(counts) else 0):
        here = first[: np.searchsorted(-counts, -step, side="left")] + step
        past[here] += _pass_on(past[here - 1], moves)
    for step in range(1, int(counts[0]) if len(counts) else 0):
        k = np.searchsorted(-counts, -step, side="left")
        here = first[:k] + counts[:k] - 1 - step
        future[here] = _pass_on(unary[here + 1] + future[here + 1], moves.T)
    return past + future, past, future


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _good_share(unary: np.ndarray, lengths: np.ndarray, at: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Inputs of the curve: 1, share of good text, and 1 for a text without lines."""
    total = np.concatenate([[0.0], np.cumsum(_sigmoid(marginals(unary, at, moves)[0]) * lengths)])
    size = np.concatenate([[0], np.cumsum(lengths)])
    size = size[at[1:]] - size[at[:-1]]
    share = (total[at[1:]] - total[at[:-1]]) / np.maximum(size, 1)
    return np.stack([np.ones(len(size)), np.where(size > 0, share, 0), size == 0], 1)


def _join(parts: list[Lines]) -> Lines:
    counts = np.concatenate([[0], *(np.diff(x.at) for x in parts)]).astype(np.int64)
    return Lines(np.concatenate([np.zeros((0, N_FEATURES), np.float32), *(x.features for x in parts)]), np.concatenate([np.zeros(0, np.int64), *(x.lengths for x in parts)]), np.cumsum(counts))


def train(texts: pa.Array, good: np.ndarray, rounds: int = 3, steps: int = 60, rate: float = 0.1, decay: float = 1e-4) -> LineModel:
    """Fit to texts of known quality.

    Lines of good texts are good. Which lines of a bad text are bad is unknown: at first all,
    after each round those that the model calls bad, and always the worst one. Without texts
    every score is a half.
    """
    lines = _join(list(line_features(texts)))
    at, n = lines.at, max(1, len(lines.lengths))
    home = np.repeat(np.arange(len(good)), np.diff(at))
    target = good.astype(np.float64)[home]
    inner = _inner(at)
    parameters = np.zeros(3 * N_FEATURES + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, rounds * steps + 1):
        weights, moves = parameters[:-4].reshape(N_FEATURES, 3).astype(np.float32), parameters[-4:].reshape(2, 2)
        unary = _unary(lines, weights)
        odds, past, future = marginals(unary, at, moves)
        pull = np.zeros((n, 3), np.float32)
        pull[: len(odds), 0] = _sigmoid(odds) - target
        pull[inner, 1], pull[inner + 1, 2] = pull[inner + 1, 0], pull[inner, 0]
        ahead = unary[inner + 1] + future[inner + 1]
        cells = np.stack([a * past[inner] + b * ahead + moves[a, b] for a in (0, 1) for b in (0, 1)])
        cells = np.exp(cells - cells.max(0))
        a, b = target[inner], target[inner + 1]
        joint = (cells / cells.sum(0)).sum(1) - np.array([((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum(), (a * (1 - b)).sum(), (a * b).sum()])
        gradient = np.append(lines.features.T @ pull[: len(odds)], joint) / n + decay * parameters
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        if step % steps == 0 and step < rounds * steps:
            worst = np.full(len(good), np.inf)
            np.minimum.at(worst, home, odds)
            target = np.where(good[home] > 0, 1.0, (odds > 0) & (odds > worst[home]))
    weights, moves = parameters[:-4].reshape(N_FEATURES, 3).astype(np.float32), parameters[-4:].reshape(2, 2)
    x, curve = _good_share(_unary(lines, weights), lines.lengths, at, moves), np.zeros(3)
    for _ in range(30):  # Newton steps of a logistic regression
        p = _sigmoid(x @ curve)
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3), x.T @ (good - p) - 1e-2 * curve)
    return LineModel(weights, moves, curve)


def score_texts(column: pa.Array, model: LineModel) -> np.ndarray:
    """Chance of each text being called good, from 0 to 1."""
    parts = [(_unary(lines, model.weights), lines.lengths, np.diff(lines.at)) for lines in line_features(column)]
    if not parts:
        return np.zeros(0)
    unary, lengths, counts = map(np.concatenate, zip(*parts))
    return _sigmoid(_good_share(unary, lengths, np.concatenate([[0], np.cumsum(counts)]), model.moves) @ model.curve)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 6000, longest: int = 50_000) -> LineModel:
    """Train on documents (doc_id, text) and judgements (doc_id, quality: 1 good, 0 bad).

    At most rows of them, of at most longest bytes each, are taken to the driver. All texts are scored whole.
    """
    sample = labelled_texts(docs, labels.select("doc_id", F.col("quality").alias("label")), rows, longest).toArrow()
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.float64))


def with_quality(docs: DataFrame, model: LineModel, column: str = "line_quality") -> DataFrame:
    """docs with the chance, 0 to 1, that each text is good; a column of that name is replaced.

    A null text counts as empty; texts without lines share one score, learnt from such examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(score_texts(text, shared.value), pa.float64())

    return docs.withColumn(column, score("text"))
