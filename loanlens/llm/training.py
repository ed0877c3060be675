"""What the text classifiers share: bounded labelled samples, calibration, network steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    size: int,
    longest: int,
    evenly: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
) -> tuple[list[str], np.ndarray]:
    """Whole texts and labels of at most ``size`` documents, chosen by a hash of their ids.

    ``labels`` has the id and a column ``label``.  Labels occur as often as
    among all documents; drawn ``evenly``, each gets about as many texts as any
    other or all that it has, so that rare ones are learned too.  Texts of more than
    ``longest`` characters are not learned from, so that the sample's size is
    bounded; rows with a null id, text or label are not learned from either.
    """
    usable = labels.select(F.col(id_column).alias("_id"), "label").dropna()
    place = F.xxhash64("_id")
    if evenly:  # about the row's place among those of its label
        usable = usable.join(F.broadcast(usable.groupBy("label").agg(F.count("*").alias("_count"))), "label")
        place = (place / F.lit(2.0**64) + 0.5) * F.col("_count")
    chosen = usable.orderBy(place, "_id", "label").limit(size).select("_id", "label")
    rows = (
        documents.select(id_column, text)
        .where(F.length(text) <= longest)
        .join(F.broadcast(chosen), F.col(id_column) == F.col("_id"))
        .select("_id", text, "label")
        .collect()
    )
    rows.sort(key=lambda r: tuple(r))
    order = np.random.default_rng(0).permutation(len(rows))
    return [rows[k][1] for k in order], np.array([rows[k][2] for k in order])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the scores that makes held-back targets most likely."""
    tried = np.geomspace(0.1, 10, 61)
    if not len(targets):
        return 1.0
    loss = [-np.log(softmax(scores / t)[np.arange(len(targets)), targets] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


class Adam:
    """Gradient steps that adapt to each weight's past gradients."""

    def __init__(self, weights: list[np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.999**self.steps)) + 1e-8)
