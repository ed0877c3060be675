"""Token ids of whole texts, by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a worker keeps of the parts that it has learned, and an entry's cost beside its characters and ids.
BYTES_KEPT = 100_000_000
BYTES_PER_ENTRY = 160

# Words that the library is asked for together; it takes about a kilobyte for each.
WORDS_AT_ONCE = 10_000

# Where a piece can be cut without changing its ids: between a letter and ASCII punctuation other
# than an apostrophe, and between a single line break and a letter.
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
CUTS = (rf"([{LETTER}])([!-&(-/:-@\[-`{{-~])", rf"([!-~{LETTER}]\n)([{LETTER}])")
WORD = re.compile(f"[{LETTER}]+")

# Begins a part that follows no space.
BARE = "\0"

# A space beside more white space or at the end.
RUN = r" (?:[\s\x0B\x1C-\x1F\x{85}\p{Z}]|\z)"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, to be sent to the tasks; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def largest_id(content: str) -> int:
    """The largest token id that the tokenizer can give."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(content).get_vocab(with_added_tokens=True).values())


def joined(lists: pa.ListArray, values: pa.DictionaryArray, ids: pa.BinaryArray) -> pa.BinaryArray:
    """The ids of each list, when ``ids`` has those of every distinct value."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ids.take(values.indices)), b"")


class Encoder:
    """Token ids as the library gives them for whole texts, without added special tokens.

    Text repeats most of its words, so the library is asked once for each
    distinct one, for many together.  These tokenizers never join what a space
    separates, except within a run of white space; a text with such a run, or
    with the name of a special token, is encoded whole.
    """

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        special = {token.content: k for k, token in self.tokenizer.get_added_tokens_decoder().items()}
        # A special token's name divides what is asked together: the library encodes both sides on their own.
        self.divider, self.divider_id = next(iter(special.items()))
        self.whole = "|".join([*map(re.escape, special), r"\x00", RUN])
        # Tokens that begin a word after a space, and those that end a word, as far as the file marks them.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins, self.ends = np.zeros((2, max(vocabulary.values()) + 1), bool)
        for token, k in vocabulary.items():
            self.begins[k], self.ends[k] = token.startswith("Ġ"), token.endswith("</w>")
        self.known: dict[str, bytes] = {}
        self.room = BYTES_KEPT

    def ask(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def ask_each(self, parts: list[str]) -> list[bytes]:
        if not parts:
            return []
        ids = self.ask(self.divider.join(parts))
        ends = 4 * np.flatnonzero(ids == self.divider_id)
        found = ids.tobytes()
        return [found[a:b] for a, b in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(found)], strict=True)]

    def ask_words(self, words: list[str]) -> list[bytes]:
        """The ids of words of plain letters, each after a space: as one text, which its tokens divide again."""
        ids = self.ask("".join(f" {word}" for word in words))
        for stops in (np.flatnonzero(self.begins[ids])[1:], np.flatnonzero(self.ends[ids])[:-1] + 1):
            if len(stops) == len(words) - 1:
                found, stops = ids.tobytes(), (4 * stops).tolist()
                return [found[a:b] for a, b in zip([0, *stops], [*stops, len(found)], strict=True)]
        return self.ask_each([f" {word}" for word in words])

    def learn(self, following: Iterable[str], first: Iterable[str]) -> dict[str, bytes]:
        """Find the ids of new parts that follow a space, and of those that do not."""
        words, others, found_words = [], [], []
        for part in following:
            (words if WORD.fullmatch(part) else others).append(part)
        first = list(first)
        found = self.ask_each([*(f" {part}" for part in others), *first])
        for at in range(0, len(words), WORDS_AT_ONCE):
            found_words += self.ask_words(words[at : at + WORDS_AT_ONCE])
        return dict(zip([*words, *others, *(BARE + part for part in first)], [*found_words, *found]))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, as little-endian unsigned 32-bit numbers."""
        rows = pa.array(texts, pa.string())
        whole = pc.match_substring_regex(rows, self.whole)
        pieces = pc.split_pattern(pc.binary_join_element_wise(BARE, rows.filter(pc.invert(whole)), ""), " ")
        distinct = pieces.flatten().dictionary_encode()
        cut = distinct.dictionary
        for pattern in CUTS:
            cut = pc.replace_substring_regex(cut, pattern, rf"\1 {BARE}\2")
        cut = pc.split_pattern(cut, " ")
        parts = cut.flatten().dictionary_encode()
        ids = joined(cut, parts, pa.array(self._recall(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()))
        ready = iter(joined(pieces, distinct, ids).to_pylist())
        return [self.ask(text) if alone else np.frombuffer(next(ready), "<u4") for text, alone in zip(texts, whole.to_pylist())]

    def _recall(self, parts: list[str]) -> list[bytes]:
        """The ids of distinct parts; new ones are learned."""
        ids = list(map(self.known.get, parts))
        gaps = [k for k, own in enumerate(ids) if own is None]
        if gaps:
            new = [parts[k] for k in gaps]
            found = self.learn([p for p in new if p[:1] != BARE], [p[1:] for p in new if p[:1] == BARE])
            for k, part in zip(gaps, new):
                ids[k] = found[part]
            self._keep(found)
        return ids

    def _keep(self, found: dict[str, bytes]) -> None:
        """Remember the new parts while there is room; the frequent ones come early."""
        size = BYTES_PER_ENTRY * len(found) + sum(map(len, found)) + sum(map(len, found.values()))
        if size <= self.room:
            self.room -= size
            self.known.update(found)


@lru_cache(maxsize=2)  # a worker keeps what it has learned from one task to the next
def encoder(content: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from whole texts to their token ids."""
    return Encoder(content)
