"""Score text quality with a classifier learnt from good and unlabelled texts only.

Positive-unlabelled learning: the texts known to be good stand for the good
class, and the risk on the bad class is what unlabelled text leaves after the
good share (the class prior, estimated from the data) is taken out. That rest
can't be negative, so it is held at zero or above.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of each kind, good and unlabelled, that the model is fitted on at most.
FIT_ROWS = 20_000
#: Byte classes whose shares describe a text.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:", "!?",
           "'\"()-", "#$%&*+/<=>@[\\]^_`{|}~"]


def _byte_classes() -> np.ndarray:
    classes = np.zeros((256, len(CLASSES) + 1))
    classes[:, -1] = 1
    for k, chars in enumerate(CLASSES):
        classes[list(chars.encode())] = np.eye(len(CLASSES) + 1)[k]
    return classes


BYTE_CLASSES = _byte_classes()


def text_shape(text: str | None) -> np.ndarray:
    """Numbers that describe how a whole text is written, in any language."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTE_CLASSES / max(len(data), 1)
    distinct = len(set(words)) / max(n, 1)
    repeated = sum(map(eq, words, words[1:])) / max(n, 1)
    lines = data.count(b"\n") + 1
    return np.array([*np.sqrt(shares), np.log1p(n), len(data) / max(n, 1) / 10, distinct,
                     distinct * np.log1p(n), np.sqrt(repeated), np.log1p(n / lines)])


def _inputs(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), np.clip(x, -6, 6)])


@dataclass
class QualityModel:
    """A logistic model of standardised text numbers."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, shapes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs((shapes - self.mean) / self.scale) @ self.weights, -40, 40)))


def _descend(good: np.ndarray, other: np.ndarray, prior: float, steps: int, ridge: float = 1e-3) -> np.ndarray:
    """Weights of least non-negative positive-unlabelled risk under the logistic loss (Adam)."""
    w, m, v = (np.zeros(good.shape[1]) for _ in range(3))
    for t in range(1, steps + 1):
        p_good, p_other = (1 / (1 + np.exp(-np.clip(x @ w, -40, 40))) for x in (good, other))
        as_bad = lambda p: -np.log(np.maximum(1 - p, 1e-12)).mean()
        rest = as_bad(p_other) - prior * as_bad(p_good)
        rest_slope = other.T @ p_other / len(other) - prior * (good.T @ p_good) / len(good)
        slope = prior * (good.T @ (p_good - 1)) / len(good) + rest_slope if rest >= 0 else -rest_slope
        slope = slope + ridge * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, other: np.ndarray) -> float:
    """Share of good texts among unlabelled ones, from scores that tell the two sets apart.

    Where good texts score high, unlabelled texts can hold no more good ones than
    texts: the least ratio of the two sets' shares above a score is the estimate.
    """
    cuts = np.quantile(good, np.linspace(0, 0.9, 46))
    shares = [((other >= c).mean() + 1 / np.sqrt(len(other))) / (good >= c).mean() for c in cuts]
    return float(np.clip(min(shares), 0.05, 0.95))


def fit_quality(good: np.ndarray, other: np.ndarray, steps: int = 1500) -> QualityModel:
    """Fit on the text numbers of good and of unlabelled texts, one row each."""
    mean, scale = other.mean(axis=0), other.std(axis=0) + 1e-6
    a, b = _inputs((good - mean) / scale), _inputs((other - mean) / scale)
    first = _descend(a, b, 0.5, steps // 3)
    prior = estimate_prior(a @ first, b @ first)
    return QualityModel(mean, scale, _descend(a, b, prior, steps), prior)


def _shapes(texts: pa.Array) -> pa.Array:
    return pa.array([text_shape(t.as_py()) for t in texts], pa.list_(pa.float64()))


def learn_quality(docs: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rows: int = FIT_ROWS) -> QualityModel | None:
    """Learn from documents whose ids are in ``good_ids`` and from any others.

    At most ``rows`` of each are used, picked by a hash of the id. None if there
    are no documents or no good ones.
    """
    shape = F.arrow_udf(_shapes, "array<double>")(F.col(text_col)).alias("shape")

    def sample(ids: DataFrame) -> np.ndarray:
        # The picked ids are few by definition, so texts needn't be shuffled to meet them.
        picked = ids.select(id_col).distinct().orderBy(F.xxhash64(F.lit("fit"), id_col)).limit(rows)
        return np.array([r[0] for r in docs.join(F.broadcast(picked), id_col, "left_semi").select(shape).collect()])

    good, other = sample(good_ids), sample(docs)
    return fit_quality(good, other) if len(good) and len(other) else None


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """Score from 0 to 1 of a whole text; higher is likelier good. NULL counts as empty.

    Without a model every text scores 0.5.
    """
    if model is None:
        return F.lit(0.5)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([text_shape(t.as_py()) for t in texts])) if len(texts) else [],
                        pa.float64())

    return F.arrow_udf(score, "double")(text)
