"""Phrase mining and spelling variants against brute force (all texts are made up)."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from loanlens.llm import phrases, spelling
from loanlens.llm.phrases import Codes, Trie, Words, collocations, pack_sorted, unpack_sorted
from loanlens.llm.spelling import near_pairs, spelling_variants

TEXT_SCHEMA = "doc_id bigint, text string, lang string"


def expected_phrases(rows, longest, least, top):
    words, counts = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            held = re.findall("[^ \t]+", piece)
            words[lang] += len(held)
            counts.update((lang, *held[a : a + k]) for k in range(1, longest + 1) for a in range(len(held) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *phrase), a in frequent.items():
        cuts = []
        for k in range(1, len(phrase)):
            l, r = counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        inside = f" {' '.join(phrase)} "
        longer = [n for p, n in frequent.items() if p[0] == lang and len(p) > len(phrase) + 1 and inside in f" {' '.join(p[1:])} "]
        if all(2 * n < a for n in longer):
            found.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    rows, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], phrase.decode(), -a, l, r, words[lang], -score))
    return rows


@pytest.mark.parametrize("round_bytes", [1 << 31, 2500])
def test_phrases_match_counting_all_of_them(spark, monkeypatch, round_bytes):
    monkeypatch.setattr(phrases, "BYTES_PER_ROUND", round_bytes)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", round_bytes // 20)
    monkeypatch.setattr(phrases, "TRIES_AT_ONCE", 2)
    rng = random.Random(5)
    vocabulary = ["the", "The", "in", "new", "york", "city", "été", "ÉTÉ", "a\tb", "x.", "loan", "?", " ", "\n"]
    rows = [(k, " ".join(rng.choices(vocabulary, range(14, 0, -1), k=30)), rng.choice(["en", "fr", None, ""])) for k in range(60)]
    rows += [(k, "new york city new york", "en") for k in range(20)] + [(1, None, "en"), (2, "", None), (3, " . ", "de")]
    table = spark.createDataFrame(rows, TEXT_SCHEMA).selectExpr("*", "1 AS phrase", "2 AS n", "3 AS rank")
    for longest, least, top in [(3, 10, 2000), (4, 3, 7), (2, 5, 3)]:
        found = [tuple(r) for r in collocations(table, longest, least, top).collect()]
        assert sorted(found) == expected_phrases(rows, longest, least, top)
    assert collocations(table.limit(0), 3, 10, 5).count() == 0


def test_a_frequent_phrase_is_passed_on_once(spark):
    rows = [(f"old red barn {k}", "en") for k in range(40)] + [("once only", "en"), (None, None)]
    texts = spark.createDataFrame(rows, "text string, lang string").repartition(8)
    buckets = phrases.Buckets(1_000)
    frequent = phrases.frequent_buckets(texts, buckets, 3, 10)
    chosen = phrases.chosen_places(texts, buckets, frequent, 0, 3, 10)
    assert sum(len(row.places) for row in chosen.collect()) == 3 * 8
    found = phrases.candidates(texts, chosen, 3)
    assert sorted(map(tuple, found.collect())) == [("en", "old red"), ("en", "old red barn"), ("en", "red barn")]


def test_the_double_array_accepts_exactly_its_phrases():
    rng = np.random.default_rng(3)
    strings = {tuple(map(int, rng.zipf(1.3, rng.integers(1, 4)) % 60)) for _ in range(3000)}
    strings = sorted(strings | {s[:k] for s in strings for k in range(1, len(s))})
    text = rng.zipf(1.3, 5000) % 70
    trie = Trie(np.array([[*s, -1, -1][:3] for s in strings]), 4)
    assert len(set(trie.slots.tolist())) == len(strings)
    found = trie.count(np.append(np.where(text < 60, text, -1), [-1] * 3), np.arange(len(text)), 3)
    states = Counter(np.concatenate(found).tolist())
    windows = Counter(tuple(text[a : a + k].tolist()) for k in (1, 2, 3) for a in range(len(text) - k + 1))
    assert [states[slot] for slot in trie.slots.tolist()] == [windows[s] for s in strings]


def test_word_codes_and_hashes(monkeypatch):
    texts = ["One two  two.three", None or "", "\t été one", "x" * 50]
    whole = Words(texts, "en")
    assert [whole.phrase(k, 1) for k in range(7)] == ["one", "two", "two", "three", "été", "one", "x" * 50]
    assert whole.joined.tolist() == [True, True, False, False, True, False, False]
    monkeypatch.setattr(phrases, "BLOCK", 5)
    assert Words(texts, "en").hashes.tolist() == whole.hashes.tolist()
    assert not set(Words(texts, "fr").hashes.tolist()) & set(whole.hashes.tolist())
    known = np.random.default_rng(0).integers(0, 1 << 64, 5000, np.uint64)
    codes = Codes(known[:3000])
    assert codes.find(known).tolist() == [*range(3000), *[-1] * 2000]


def test_sorted_numbers_survive_packing():
    for values in ([], [0], [0, 0, 254, 255, 256, 256, 5000], [510, 765]):
        assert unpack_sorted(pack_sorted(np.array(values, np.int64))).tolist() == values


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_near_words_match_comparing_all_pairs(monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 5)
    rng = random.Random(2)
    words = np.array(sorted({"".join(rng.choices("abcéi", k=rng.randint(3, 7))) for _ in range(900)} | {"a" * 130, "a" * 131}), object)
    own = np.array([rng.random() < 0.6 for _ in words])
    found = set(zip(*(side.tolist() for side in near_pairs(words, own))))
    every = product(range(len(words)), np.flatnonzero(own).tolist())
    assert found == {(a, b) for a, b in every if one_edit(words[a], words[b])}


@pytest.mark.parametrize("shard", [100_000, 20])
def test_variants_lead_to_their_most_frequent_form(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard)
    rng = random.Random(4)
    words = {"".join(rng.choices("aeérst", k=rng.randint(4, 6))): rng.choice([1, 2, 3, 25, 40, 400]) for _ in range(400)}
    words |= {"payment": 900, "paymant": 50, "paymnt": 2, "paymont": 50, "Paymants": 3}
    texts = [f"{w}{rng.choice([' ', '-', '1', '. '])}" * n for w, n in words.items()]
    table = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*texts, None, "", "12 ab"])], TEXT_SCHEMA)
    found = {r.word: r for r in spelling_variants(table.selectExpr("*", "1 AS word", "2 AS n"), shortest=4).collect()}
    counts = {w.lower(): n for w, n in words.items() if n > 1}
    assert {w: r.n for w, r in found.items()} == counts
    for word, row in found.items():
        near = sorted((-n, w) for w, n in counts.items() if one_edit(w, word))
        form = near[0][1] if near and -near[0][0] >= 10 * counts[word] else None
        assert (row.n_near, row.form, row.form_n) == (len(near), form, counts.get(form))
        while found[word].form:
            word = found[word].form
        assert row.root == word
    assert found["paymants"].root == "payment"
    assert spelling_variants(table.limit(0)).count() == 0
