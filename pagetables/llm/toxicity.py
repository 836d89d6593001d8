"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Clean examples are never needed: the risk of calling clean text toxic is estimated from
unlabelled text, corrected by the share of toxic text in it, and held non-negative
(non-negative positive-unlabelled learning). The model is a linear one over the distinct
words of a text and the first letters of its longer words, trained with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.llm.samples import labelled_texts
from pagetables.llm.wordhash import hash_spans, text_slices, utf8_buffer, word_spans

FEATURE_BITS = 20
STEM_BYTES = 5


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its range, the distinct features, and the texts' offsets into them."""
    data, offsets = utf8_buffer(column)
    for first, last in text_slices(offsets):
        own = offsets[first : last + 1] - offsets[first]
        mapped, starts, ends, at = word_spans(data[offsets[first] : offsets[last]], own)
        text = np.repeat(np.arange(last - first), np.diff(at))
        long = ends - starts > STEM_BYTES
        hashes = np.concatenate([hash_spans(mapped, starts, ends), ~hash_spans(mapped, starts[long], starts[long] + STEM_BYTES)])
        feature = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        pairs = np.sort(np.concatenate([text, text[long]]) << FEATURE_BITS | feature)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        yield first, last, pairs & ((1 << FEATURE_BITS) - 1), np.searchsorted(pairs >> FEATURE_BITS, np.arange(last - first + 1))


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[at[1:]] - total[at[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(
    toxic: pa.ListArray,
    unlabelled: pa.ListArray,
    prior: float,
    steps: int = 120,
    rate: float = 0.1,
    shrink: float = 3e-4,
    least_texts: int = 3,
) -> tuple[np.ndarray, float]:
    """Weights of all features and the intercept, by full-batch Adam with soft thresholding.

    The risk is prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean)).
    Features of fewer than least_texts examples stay at 0. Without toxic examples every text scores the prior.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    prior = float(np.clip(prior, 1e-3, 0.999))
    intercept = float(np.log(prior / (1 - prior)))
    if not len(toxic) or not len(unlabelled):
        return weights, intercept
    texts = pa.concat_arrays([toxic, unlabelled])
    features = texts.flatten().to_numpy()
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), texts.value_lengths().to_numpy())
    kept = np.flatnonzero(np.bincount(features, minlength=1 << FEATURE_BITS) >= least_texts)
    place = np.full(1 << FEATURE_BITS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    columns = place[features]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    at = np.searchsorted(rows, np.arange(len(texts) + 1))
    n_toxic = len(toxic)
    share = np.where(np.arange(len(texts)) < n_toxic, 1 / n_toxic, 1 / len(unlabelled))
    w = np.zeros(len(kept) + 1)
    w[-1] = intercept
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin = _sums(w[columns], at) + w[-1]
        score = _sigmoid(margin)
        as_clean = np.logaddexp(0, margin) * share
        clean_risk = as_clean[n_toxic:].sum() - prior * as_clean[:n_toxic].sum()
        pull = score * share  # gradient of the loss as clean
        pull[:n_toxic] *= -prior
        if clean_risk < 0:  # over-fitted: step back out of the negative risk
            pull = -pull
        else:
            pull[:n_toxic] += prior * (score[:n_toxic] - 1) / n_toxic
        gradient = np.append(np.bincount(columns, pull[rows], len(kept)), pull.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        scale = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        w -= scale * mean / (1 - 0.9**step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - scale[:-1] * shrink, 0)
    weights[kept] = w[:-1]
    return weights, float(w[-1])


def score_texts(column: pa.Array, weights: np.ndarray, intercept: float) -> np.ndarray:
    """Chance of each text being toxic, from 0 to 1."""
    scores = [_sigmoid(_sums(weights[features], at) + intercept) for _, _, features, at in text_features(column)]
    return np.concatenate(scores) if scores else np.zeros(0)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    intercept: float


def fit(docs: DataFrame, labels: DataFrame, toxic_rows: int = 2000, unlabelled_rows: int = 6000, steps: int = 120, longest: int = 50_000) -> ToxicityModel:
    """Train on documents (doc_id, text) and judgements (doc_id, toxic).

    Of the judgements, only which documents are toxic and how common that is are used. The
    unlabelled texts are documents taken whatever their judgement. Both samples are bounded, and
    hold texts of at most longest bytes. All texts are scored whole.
    """
    judged = labels.filter(F.col("toxic").isNotNull())
    found = judged.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    toxic = judged.filter("toxic = 1").select("doc_id", F.lit(1).alias("label"))
    unlabelled = judged.select("doc_id", F.lit(0).alias("label"))

    @F.arrow_udf("array<int>")
    def features(text: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found, pa.int32())) for _, _, found, at in text_features(text)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    examples = [
        labelled_texts(docs, sample, rows, longest).select(features("text").alias("features")).toArrow()["features"].combine_chunks()
        for sample, rows in ((toxic, toxic_rows), (unlabelled, unlabelled_rows))
    ]
    return ToxicityModel(*train(*examples, prior=found or 0.0, steps=steps))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """docs with the chance, 0 to 1, that each text is toxic; a column of that name is replaced.

    A null text counts as empty; an empty one gets the score of a text without any known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(score_texts(text, shared.value.weights, shared.value.intercept), pa.float64())

    return docs.withColumn(column, score("text"))
