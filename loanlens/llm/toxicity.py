"""Toxicity by weak supervision: voters, a generative label model, a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .texts import map_texts

# Words that insult or demean; each is one voter.
INSULTS = (
    "bastard clown creep disgusting dumb filthy fool garbage hateful idiot idiotic imbecile loser moron "
    "pathetic pig scum shameless stupid trash ugly useless vermin vile worthless"
).split()

# Phrases that attack somebody; each is one voter.
PATTERNS = [
    r"\b(?:i|we) (?:hate|despise) (?:you|them|him|her)\b",
    r"\bshut (?:up|your mouth)\b",
    r"\b(?:go to|burn in|rot in) hell\b",
    r"\bkill (?:yourself|them all)\b",
    r"\b(?:you are|you're|youre|they are) (?:such |all )?(?:an? )?(?:" + "|".join(INSULTS) + r")s?\b",
    r"\bnobody (?:likes|wants) you\b",
]
ATTACK = [re.compile(p) for p in PATTERNS]
WORD = re.compile(r"[^\W\d_]+")

# Letters of a stem, and the words within which it must occur again to tell.
STEM = 5
STEM_AGAIN = 100

# Voters learned from the labelled texts, at most, and the texts that a word must occur in.
LEARNED_VOTERS = 60
LEAST_TEXTS = 8

# Standard errors by which a word's link with the label exceeds coincidence.
LEAST_STRENGTH = 7

# Correlation given the label from which voters count as repeating one another.
REPEATING = 0.4


def words_of(text: str) -> set[str]:
    """The text's words in lower case, and ``stem*`` for each stem that longer words repeat close by.

    Insults inflect, so a family of words can tell more than any one of them.
    What surrounds such a passage, however long, does not hide its families.
    """
    words = WORD.findall(text.lower())
    families, last = set(), {}
    for at, word in enumerate(words):
        if len(word) > STEM:
            stem = word[:STEM]
            if at - last.get(stem, -STEM_AGAIN - 1) <= STEM_AGAIN:
                families.add(f"{stem}*")
            last[stem] = at
    return families.union(words)


def link_strength(texts: list[set[str]], chance: np.ndarray) -> dict[str, float]:
    """By how many standard errors each word goes with toxic texts more than coincidence would have it."""
    counts, sums = Counter(), Counter()
    for words, c in zip(texts, chance - chance.mean()):
        counts.update(words)
        for w in words:
            sums[w] += c
    size, spread = len(texts), chance.std() + 1e-9
    return {w: sums[w] / spread / np.sqrt(n * (1 - n / size) + 1e-9) for w, n in counts.items() if n >= LEAST_TEXTS}


def telling_words(strength: dict[str, float]) -> list[str]:
    """Words and stems that labelled toxic texts use far more than the others, the most telling first."""
    telling = sorted((w for w in strength if strength[w] >= LEAST_STRENGTH), key=lambda w: (-strength[w], w))
    chosen: dict[str, str] = {}
    for word in telling:  # a stem and its words would say the same twice
        if word.rstrip("*")[:STEM] not in chosen:
            chosen[word.rstrip("*")[:STEM]] = word
    return list(chosen.values())[:LEARNED_VOTERS]


def label_model(votes: np.ndarray, chance: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance that each text is toxic, by what its voters say.

    ``votes`` has a row per text and a column per voter, 1 where it fires; a
    silent voter abstains.  The model has a hidden label per text and, per
    voter, the rate at which it fires for either label;
    expectation-maximisation finds both.  The chances given count throughout
    as the word of one more voter, which ties the hidden label to its meaning.  Voters that
    still fire together given the label repeat one another, so each counts for
    less by the sum of its correlations.  Returns the chances, the rates (two
    rows) and the voters' weights.
    """
    given, weight = np.log(chance / (1 - chance)), np.ones(votes.shape[1])
    for _ in range(rounds):
        sides = np.stack([1 - chance, chance])
        rates = (sides @ votes + 0.1) / (sides.sum(axis=1, keepdims=True) + 1)
        rest = votes - np.outer(1 - chance, rates[0]) - np.outer(chance, rates[1])
        deviation = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        correlation = (rest.T @ rest) / len(votes) / np.outer(deviation, deviation)
        np.fill_diagonal(correlation, 0)
        weight = 1 / (1 + np.where(correlation > REPEATING, correlation, 0).sum(axis=0))
        silent = ~votes.any(axis=1)
        quiet = ((sides * silent).sum(axis=1) + 0.1) / (sides.sum(axis=1) + 1)
        start = np.log(sides[1].mean() / sides[0].mean()) + silent * np.log(quiet[1] / quiet[0])
        chance = 1 / (1 + np.exp(-(start + given + (votes * np.log(rates[1] / rates[0])) @ weight).clip(-30, 30)))
    return chance, rates, weight


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability from the words that occur in the text."""
        found = sum(self.weights[w] for w in words_of(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(found + self.bias, -30, 30))))


def train(texts: list[str], labels: np.ndarray, steps: int = 25) -> ToxicityModel:
    """Label the texts by their voters and fit a sparse linear classifier to those labels.

    The given labels choose the learned voters and are where the label model starts.
    """
    if not texts:
        return ToxicityModel({}, 0.0)
    words, labels = [words_of(t) for t in texts], labels.astype(int)
    linked = link_strength(words, labels)
    # A listed word that many labelled texts use without being toxic means something else there.
    voters = [w for w in INSULTS if linked.get(w, LEAST_STRENGTH) >= LEAST_STRENGTH]
    voters = list(dict.fromkeys([*voters, *telling_words(linked)]))
    votes = np.array([[v in w for v in voters] + [bool(p.search(t.lower())) for p in ATTACK] for t, w in zip(texts, words)])
    votes = votes[:, votes.any(axis=0)].astype(float)
    chance = np.where(labels == 1, 0.9, 0.05)
    if votes.shape[1]:
        chance = label_model(votes, chance)[0]

    strength = link_strength(words, chance)
    known = sorted({w for w, z in strength.items() if abs(z) >= LEAST_STRENGTH} | (set(voters) & set().union(*words)))
    number = {w: k for k, w in enumerate(known)}
    present = np.zeros((len(texts), len(known) + 1))
    present[:, -1] = 1
    for row, found in enumerate(words):
        present[row, [number[w] for w in found if w in number]] = 1
    weights, penalty = np.zeros(len(known) + 1), np.full(len(known) + 1, 0.2)
    penalty[-1] = 1e-3
    for _ in range(steps):
        likely = 1 / (1 + np.exp(-(present @ weights).clip(-30, 30)))
        curve = (present.T * (likely * (1 - likely))) @ present + np.diag(penalty)
        weights -= np.linalg.solve(curve, present.T @ (likely - chance) + penalty * weights)
    return ToxicityModel(dict(zip(known, weights.tolist())), float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, toxic_from: float = 0.5, text: str = "text") -> DataFrame:
    """The documents with ``score`` and ``predicted`` in place of the text.

    The score is the probability that the whole text is toxic; ``predicted`` is
    1 from ``toxic_from`` on.  Null and empty texts get the score of a text
    without telling words.  Repeated rows get equal results; an empty table
    gives no rows.
    """

    def start():
        def work(texts: list[str]) -> tuple[list, ...]:
            scores = [model.score(t) for t in texts]
            return scores, [int(s >= toxic_from) for s in scores]

        return work

    return map_texts(documents, text, {"score": pa.float64(), "predicted": pa.int32()}, start)
