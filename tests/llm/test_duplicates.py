"""Exact and near duplicates against plain comparisons of all texts (all texts are made up)."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from loanlens.llm.components import connected_components
from loanlens.llm.exact_duplicates import exact_duplicates, golomb_decode, golomb_encode, number_of_parties
from loanlens.llm.near_duplicates import BKTree, near_duplicates, near_links, simhash

ODD_TEXTS = [None, "", " \n\t", "a b", "ab", "a  b ", "A b", "é x", "e x", "a b", "w " * 50_000, "a b"]


def test_golomb_round_trip():
    rng = np.random.default_rng(3)
    for top in (5, 300, 10**6, 2**45):
        values = np.unique(rng.integers(0, top, 200))
        assert (golomb_decode(golomb_encode(values, top // len(values)), len(values)) == values).all()
    assert len(golomb_decode(golomb_encode(np.empty(0, np.int64), 1), 0)) == 0


def test_few_lists_are_exchanged_however_many_documents():
    assert number_of_parties(1_000, 8) == 8
    assert number_of_parties(2_500_000_000, 8) == 2_500
    assert number_of_parties(50_000_000_000, 8) ** 2 < 10_000_000


def test_exact_duplicates_match_plain_grouping(documents_of):
    rows = list(enumerate(ODD_TEXTS)) + [(100 + k, "same text") for k in range(300)]
    groups = {}
    for doc_id, text in rows:
        text = text or ""
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text), []).append((-len(text), doc_id))
    expected = {
        (doc_id, min(members)[1], len(members), doc_id == min(members)[1], hashlib.sha256(bare.encode()).hexdigest())
        for bare, members in groups.items()
        for _, doc_id in members
    }
    found = exact_duplicates(documents_of(rows)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected


def test_exact_duplicates_with_null_and_repeated_ids(documents_of):
    found = exact_duplicates(documents_of([(None, "x y"), (3, "xy"), (7, "z"), (7, "z")])).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 4
    # "x y" is the longer text, so the row without an id stays.
    assert by_id[None].kept and not by_id[3].kept and by_id[3].keep_id is None
    assert by_id[7].kept and by_id[7].group_size == 2


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_empty_table_gives_no_rows(documents_of, operator):
    assert operator(documents_of([])).collect() == []


def test_simhash_bits_are_majorities():
    words = "The quick quick fox JUMPS over É".split()
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lowered[k : k + 3]).encode(), 42) for k in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(" ".join(words), 3) == expected
    assert simhash("one two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash(" \n", 3) == 0


def test_bk_tree_finds_everything_within_the_radius():
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values for _ in range(5)]
    values = list(dict.fromkeys(values))
    tree = BKTree()
    for k, value in enumerate(values):
        assert sorted(tree.add(value, 2)) == [j for j in range(k) if (values[j] ^ value).bit_count() <= 2]


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(9)
    start = rng.getrandbits(64)
    values = {start}
    for _ in range(400):  # a drifting family, neighbours 1 to 3 bits apart
        start ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3])))
        values.add(start)
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    distinct = spark.createDataFrame([(v, k) for k, v in enumerate(signed)], "fingerprint bigint, first_id bigint")
    found = {r.id: r.component for r in connected_components(near_links(distinct, 2)).collect()}
    group = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [found.get(k, k) for k in range(len(values))] == group


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(60)] + [(1000, 1000 + k) for k in range(200)] + [(5000, 5000)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{k: 0 for k in range(1, 61)}, **{1000 + k: 1000 for k in range(1, 200)}}


def test_near_duplicates_of_odd_rows(documents_of):
    rows = [*enumerate(ODD_TEXTS), (None, "a b")]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents_of(rows)).collect()}
    assert None not in found and len(found) == len(ODD_TEXTS)
    assert found[0] == found[1] == found[2] == 0
    assert found[3] == found[5] == found[6] == found[11] == 3
