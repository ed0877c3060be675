"""Text quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .texts import map_texts
from .training import Adam, softmax, temperature

DIMENSIONS = 64
NONZERO = 6
HIDDEN = 32
WINDOW = 2
LEAST_COUNT = 3
# Words outside the vocabulary share this many vectors by hash.
OTHER_WORDS = 256
WORDS_KEPT = 500_000

TOKEN = re.compile(r"[^\W\d_]+|[\d_]+|[^\w\s]+")
SHOUTED, NUMBER, AGAIN = "<shouted>", "<number>", "<again>"


def word_of(token: str) -> str:
    """What a token counts as: numbers are alike, and so are words in capitals."""
    if token.isalpha():
        return SHOUTED if len(token) > 1 and token.isupper() else token.lower()
    return NUMBER if token[0].isdigit() or token[0] == "_" else token


class Vocabulary(dict):
    """Number of each token; remembers those it has worked out."""

    def __init__(self, words: dict[str, int]) -> None:
        self.words = words

    def __missing__(self, token: str) -> int:
        word = word_of(token)
        number = self.words.get(word)
        if number is None:
            number = len(self.words) + zlib.crc32(word.encode("utf-8", "surrogatepass")) % OTHER_WORDS
        if len(self) < WORDS_KEPT:
            self[token] = number
        return number

    def numbers(self, text: str) -> np.ndarray:
        """Numbers of the text's tokens; one that repeats the token before it counts as a repetition."""
        found = np.array([self[t] for t in TOKEN.findall(text)], np.int64)
        found[1:][found[1:] == found[:-1]] = self.words[AGAIN]
        return found


@dataclass
class QualityModel:
    words: dict[str, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0
    known: Vocabulary = field(default=None, repr=False)

    def pooled(self, text: str) -> np.ndarray:
        """Mean vector of the text's words, zero for a text without any."""
        if self.known is None:
            self.known = Vocabulary(self.words)
        numbers = self.known.numbers(text)
        return self.vectors[numbers].mean(axis=0) if len(numbers) else np.zeros(DIMENSIONS, np.float32)

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, offset = self.layers
        return np.maximum(inputs @ first + bias, 0) @ second + offset

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Calibrated probability that each text is good."""
        return softmax(self.outputs(np.stack([self.pooled(t) for t in texts])) / self.temperature)[:, 1]


def word_vectors(texts: list[str], words: dict[str, int]) -> np.ndarray:
    """Random indexing: each word's vector sums the sparse random signatures of its neighbours.

    A word's own signature is added, so that words seen in like company differ a little.
    """
    random, size = np.random.default_rng(0), len(words) + OTHER_WORDS
    signatures = np.zeros((size, DIMENSIONS), np.float32)
    for row in signatures:
        row[random.choice(DIMENSIONS, NONZERO, replace=False)] = random.choice([-1, 1], NONZERO)
    vectors, known = signatures.copy(), Vocabulary(words)
    for text in texts:
        numbers = known.numbers(text)
        for step in range(1, WINDOW + 1):
            np.add.at(vectors, numbers[step:], signatures[numbers[:-step]])
            np.add.at(vectors, numbers[:-step], signatures[numbers[step:]])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-6)


def train(texts: list[str], labels: np.ndarray, epochs: int = 60, batch: int = 64) -> QualityModel:
    """Learn word vectors and the network; calibrate on a fifth of the texts held back.

    Without texts of both labels the model gives every text the share of label 1.
    """
    counts = Counter(word_of(t) for text in texts for t in TOKEN.findall(text))
    common = sorted(w for w, n in counts.items() if n >= LEAST_COUNT)
    words = {w: k for k, w in enumerate(dict.fromkeys([SHOUTED, NUMBER, AGAIN, *common]))}
    random = np.random.default_rng(1)
    layers = [random.normal(0, 0.2, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 2)), np.zeros(2)]
    model = QualityModel(words, word_vectors(texts, words), layers)
    if not texts:
        return model
    inputs = np.stack([model.pooled(t) for t in texts]).astype(float)
    mean, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    scaled, labels, fitted = (inputs - mean) / spread, labels.astype(int), len(texts) - len(texts) // 5
    steps = Adam(layers, 0.003)
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(fitted), -(-fitted // batch)):
            hidden = np.maximum(scaled[rows] @ layers[0] + layers[1], 0)
            error = softmax(hidden @ layers[2] + layers[3])
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ layers[2].T) * (hidden > 0)
            decay = [1e-3 * layers[0], 0, 1e-3 * layers[2], 0]
            gradients = [scaled[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            steps.step([g + d for g, d in zip(gradients, decay)])
    model.temperature = temperature(model.outputs(scaled[fitted:]), labels[fitted:])
    # The scaling moves into the first layer, so that pooled vectors go in as they are.
    layers[0] /= spread[:, None]
    layers[1] -= mean @ layers[0]
    model.known = None
    return model


def score_quality(documents: DataFrame, model: QualityModel, good_from: float = 0.3, text: str = "text") -> DataFrame:
    """The documents with ``score`` and ``predicted`` in place of the text.

    The score is the calibrated probability that the whole text is good;
    ``predicted`` is 1 from ``good_from`` on.  Null and empty texts get the
    score of a text without words.  Repeated rows get equal results; an empty
    table gives no rows.
    """

    def start():
        def work(texts: list[str]) -> tuple[list, ...]:
            scores = model.probabilities(texts)
            return scores, (scores >= good_from).astype(int)

        return work

    return map_texts(documents, text, {"score": pa.float64(), "predicted": pa.int32()}, start)
