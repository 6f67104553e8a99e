"""Text quality learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning: no text is known to be bad. With the share of good texts among
the unlabelled ones (the class prior), the risk on bad texts is the risk on unlabelled texts less
the part that good texts contribute. That difference is kept from going negative, which stops a
flexible model from memorising the unlabelled sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionary.llm.columns import sampled

#: About how many texts of either kind the model is fitted on.
SAMPLE = 20_000
HIDDEN = 24
STEPS = 1500
BATCH = 512
SYMBOLS = b"#*$%&|<>@^~_=+\\/{}[]"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))


def features(text: str | None) -> list[float]:
    """What the form of a text shows: lengths, character classes and repetition. Zeros if empty."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = len(words), len(raw)
    if not n:
        return [0.0] * 14
    count = lambda chars: size - len(raw.translate(None, chars))
    letters = count(LETTERS)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    pairs = list(zip(words, words[1:]))
    return [
        np.log1p(n), np.log1p(size / n), letters / size, count(UPPER) / max(1, letters), count(b"0123456789") / size,
        min(3.0, count(SYMBOLS) / n), min(3.0, count(b"!?") / n), min(1.0, count(b".") / n), min(1.0, count(b",;:") / n),
        len(set(words)) / n, len(set(words)) / n ** 0.8, sum(map(eq, words, words[1:])) / n,
        1 - len(set(pairs)) / max(1, len(pairs)), 1 - len(set(lines)) / len(lines),
    ]


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Likelihood of good quality, 0 to 1, by row of features."""
        return _sigmoid(_forward(np.clip((rows - self.mean) / self.scale, -6, 6), self.weights)[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _forward(x: np.ndarray, w: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ w[0] + w[1])
    return hidden, hidden @ w[2] + w[3]


def _train(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, seed: int) -> list[np.ndarray]:
    """Weights that minimise the non-negative unbiased risk; with no prior, tell the samples apart."""
    rng = np.random.default_rng(seed)
    width = good.shape[1]
    w = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, STEPS + 1):
        p, u = good[rng.integers(len(good), size=BATCH)], unlabelled[rng.integers(len(unlabelled), size=BATCH)]
        x = np.concatenate([p, u])
        hidden, out = _forward(x, w)
        s = _sigmoid(out)
        # logistic loss: gradient s - 1 towards good, s towards bad
        as_good, as_bad = (s - 1) / BATCH, s / BATCH
        if prior is None:
            grad = np.concatenate([as_good[:BATCH], as_bad[BATCH:]])
        else:
            bad_loss = np.logaddexp(0, out)
            negative_risk = bad_loss[BATCH:].mean() - prior * bad_loss[:BATCH].mean()
            if negative_risk >= 0:
                grad = np.concatenate([prior * (as_good[:BATCH] - as_bad[:BATCH]), as_bad[BATCH:]])
            else:  # undo the overfit part only
                grad = np.concatenate([prior * as_bad[:BATCH], -as_bad[BATCH:]])
        back = np.outer(grad, w[2]) * (1 - hidden ** 2)
        grads = [x.T @ back, back.sum(0), hidden.T @ grad, np.array([grad.sum()])]
        for k, g in enumerate(grads):
            g = g + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            w[k] = w[k] - 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among unlabelled ones, from the scores of a good-against-unlabelled model.

    Among the texts that look best nearly all are good, so the smallest ratio between the shares
    of both samples above a threshold bounds the prior from above; thresholds with few texts,
    where the ratio is noise, don't count.
    """
    good, unlabelled = np.sort(good), np.sort(unlabelled)
    cuts = np.quantile(good, np.linspace(0, 0.8, 81))
    above = lambda scores: 1 - np.searchsorted(scores, cuts) / len(scores)
    slack = np.sqrt(1 / len(good)) + np.sqrt(1 / len(unlabelled))
    ratio = (above(unlabelled) + slack) / np.maximum(above(good), 1e-9)
    return float(np.clip(ratio.min(), 0.05, 0.98))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, seed: int = 7) -> QualityModel:
    """Fit a model on features of trusted good texts and of unlabelled texts.

    Without a ``prior`` it is estimated. The same samples and seed give the same model. With an
    empty sample the model scores every text 0.5.
    """
    width = len(features(None))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], prior or 0.5)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    a, b = (np.clip((x - mean) / scale, -6, 6) for x in (good, unlabelled))
    if prior is None:
        apart = _train(a, b, None, seed)
        prior = estimate_prior(_forward(a, apart)[1], _forward(b, apart)[1])
    return QualityModel(mean, scale, _train(a, b, prior, seed), prior)


def _featured(docs: DataFrame, text_col: str) -> np.ndarray:
    """Features of every row, on the driver; only for samples of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64()))], ["x"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "x array<double>").toArrow().column(0).to_pylist()
    return np.array(sorted(rows)).reshape(len(rows), len(features(None)))


def fit_model(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              sample: int = SAMPLE, prior: float | None = None) -> QualityModel:
    """Fit on ``docs`` (unlabelled) and those of them whose id is in ``trusted`` (good).

    Each side is sampled down to about ``sample`` texts.
    """
    chosen = sampled(trusted.select(id_col).distinct(), id_col, sample, 11)
    good = docs.join(F.broadcast(chosen), id_col, "left_semi")
    return fit(_featured(good, text_col), _featured(sampled(docs, id_col, sample, 11), text_col), prior)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row; null and empty texts are scored as texts without words."""
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.array([features(t.as_py()) for t in batch.column(1)]))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    return chosen.mapInArrow(run, f"`{id_col}` {chosen.schema[id_col].dataType.simpleString()}, score double")
