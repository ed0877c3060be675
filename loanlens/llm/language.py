"""Language identification with averaged subword embeddings."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .texts import map_texts
from .training import Adam, softmax, temperature

UNDETERMINED = "und"
BUCKETS = 1 << 13
DIMENSIONS = 16
SUBWORD_LENGTHS = (2, 3, 4)

# Letters, and a few signs such as fractions and raised digits that the pattern takes for them.
LETTER = re.compile(r"[^\W\d_]")
# ASCII bytes that are not letters become spaces; the bytes of other scripts stay.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> np.ndarray:
    """Hash buckets of the text's subwords: its runs of 2, 3 and 4 bytes, repeats included."""
    letters = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(LETTERS_ONLY).split())
    codes = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
    run, found = codes, []
    for length in range(2, max(SUBWORD_LENGTHS) + 1):
        run = run[:-1] * np.uint32(0x01000193) + codes[length - 1 :]
        if length in SUBWORD_LENGTHS:
            found.append((run * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return np.concatenate(found)


def shares(text: str) -> np.ndarray:
    """Share of each bucket among the text's subwords."""
    counts = np.bincount(subwords(text), minlength=BUCKETS).astype(np.float32)
    return counts / max(1, counts.sum())


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        return shares(text) @ self.embeddings @ self.weights + self.bias

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not any(found[0].isalpha() for found in LETTER.finditer(text)):
            return UNDETERMINED, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def train(texts: list[str], languages: np.ndarray, epochs: int = 12, batch: int = 32) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent; calibrate on a fifth held back."""
    random = np.random.default_rng(0)
    names = sorted(set(languages.tolist()))
    targets = np.searchsorted(names, languages) if names else np.empty(0, int)
    inputs = np.stack([shares(t) for t in texts]) if texts else np.empty((0, BUCKETS), np.float32)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    model = LanguageModel(names, embeddings, np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names)))
    fitted = len(texts) - len(texts) // 5
    steps = Adam([model.embeddings, model.weights, model.bias], 0.02)
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(fitted), -(-fitted // batch) or 1):
            pooled = inputs[rows] @ model.embeddings
            error = softmax(pooled @ model.weights + model.bias) if names else np.empty((0, 0))
            error[np.arange(len(rows)), targets[rows]] -= 1
            error /= max(1, len(rows))
            steps.step([inputs[rows].T @ (error @ model.weights.T), pooled.T @ error, error.sum(axis=0)])
    held = inputs[fitted:] @ model.embeddings @ model.weights + model.bias
    model.temperature = temperature(held, targets[fitted:])
    return model


def identify_language(
    documents: DataFrame, model: LanguageModel, least: float = 0.5, text: str = "text"
) -> DataFrame:
    """The documents with ``lang_pred``, ``score`` and ``accepted`` in place of the text.

    The score is the calibrated probability of the prediction.  A prediction
    that is likelier wrong than right (a score under ``least``) is not
    accepted, nor is a text without letters (null and empty ones too), whose
    prediction is ``und`` with score 0.  Repeated rows get equal results; an
    empty table gives no rows.
    """

    def start():
        def work(texts: list[str]) -> tuple[list, ...]:
            found = [model.predict(t) for t in texts]
            return [f[0] for f in found], [f[1] for f in found], [f[0] != UNDETERMINED and f[1] >= least for f in found]

        return work

    return map_texts(documents, text, {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}, start)
