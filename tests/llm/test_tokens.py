"""Token ids, packing and token files by exact round trips (all texts are made up)."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlens.llm.concatenation import concatenate_and_cut, whole_sequences
from loanlens.llm.packing import cut_points, fullest_combination, minimum_bin_slack, pack_documents
from loanlens.llm.token_files import TokenFile, read_token_files, write_token_files
from loanlens.llm.texts import much_at_once
from loanlens.llm.tokens import Encoder, encoder, tokenizer_json
from loanlens.session import run_folder

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXTS = [None, "", " ", "a  b", "It's 12 o'clock.\n\n  Go!", "<|endoftext|> x", "é\t ñ \x1c y", "word " * 3000, "same", "same"]


def plain(name: str):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_remembered_pieces_give_the_library_ids(name):
    encode, expected = encoder(tokenizer_json(name)), plain(name)

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet=st.sampled_from(list("ab'sLL,.!12é \n\t  \x01\x1cΣ")), max_size=30))
    def check(text):
        assert encode([text])[0].tolist() == expected(text)

    check()
    assert [e.tolist() for e in encode([t or "" for t in TEXTS])] == [expected(t) for t in TEXTS]


@pytest.mark.parametrize("name", FILES)
def test_words_beside_punctuation_and_breaks_give_the_library_ids(name):
    encode, expected = Encoder(tokenizer_json(name)), plain(name)
    texts = ["End.\nNext (one),\ntwo\n\nthree", "a@b.co, x_y 12,5%", " ß Ünï\u00a0\nz \u2028q", "nul\0 \0x", "ends ", "İstanbul e\u0301", "a\nb\nc d\u2028\ne"]
    assert [ids.tolist() for ids in encode(texts)] == [expected(text) for text in texts]


def test_the_library_is_asked_for_few_words_at_once(monkeypatch):
    encode, asked = Encoder(tokenizer_json(FILES[0])), []
    ask = encode.ask
    monkeypatch.setattr(encode, "ask", lambda text: asked.append(len(text)) or ask(text))
    letters = "abcdefghijklmnopqrstuvwxyz"
    encode([" ".join(a + b + c + d for a in letters for b in letters for c in letters for d in "aeiou")])
    assert max(asked) <= 50_000


def test_texts_are_handed_over_by_size():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 3_000_000, None, "y", "z" * 9_000_000, *["w"] * 700]})
    assert [part.num_rows for part in much_at_once([batch, batch.slice(4)])] == [3, 701, 700]


def test_only_new_pieces_are_learned(monkeypatch):
    encode, learned = Encoder(tokenizer_json(FILES[0])), []
    learn = encode.learn

    def record(following, first):
        following = list(following)
        learned.append(sorted(following))
        return learn(following, first)

    monkeypatch.setattr(encode, "learn", record)
    once, again = encode(["one two three"]), encode(["one two three", "one two four"])
    assert learned == [["three", "two"], ["four"]]
    assert again[0].tolist() == once[0].tolist()


def test_fullest_combination_is_optimal():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = rng.integers(1, 40, 8)
        counts = dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True))))
        taken = fullest_combination(counts, 60)
        sums = {0}
        for length in lengths.tolist():
            sums |= {s + length for s in sums if s + length <= 60}
        assert sum(k * n for k, n in taken) == max(sums)
        assert all(n <= counts[k] for k, n in taken)


def test_every_piece_is_packed_once():
    counts = {1024: 5, 700: 9, 324: 8, 500: 31, 24: 17, 3: 40}
    used = dict.fromkeys(counts, 0)
    for times, pieces in minimum_bin_slack(counts, 1024):
        assert sum(k * n for k, n in pieces) <= 1024
        for k, n in pieces:
            used[k] += times * n
    assert used == counts


def test_cut_points():
    assert cut_points(5, 10) == [0]
    assert cut_points(10, 10) == [0]
    assert cut_points(25, 10) == [0, 5, 15]


def test_packed_sequences_hold_every_token(documents_of):
    rows = [*enumerate(TEXTS), (None, "no id")]
    packed = pack_documents(documents_of(rows), tokenizer_json(FILES[0]), end_id=2, capacity=64)
    pieces, expected = packed.toPandas(), plain(FILES[0])
    for doc_id, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        ids = np.concatenate([np.frombuffer(i, "<u4") for i in own.ids])
        assert ids.tolist() == expected(text) + [2]
        assert own.start.tolist() == np.cumsum([0, *own.length[:-1]]).tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.cumsum([0, *own.length[:-1]]).tolist()
        assert own.length.sum() <= 64
    assert pieces.sequence_id.nunique() <= pieces.length.sum() // 64 + 2
    assert pack_documents(documents_of([]), tokenizer_json(FILES[0]), 2, 64).count() == 0


@pytest.mark.parametrize("length", [1, 7, 64, 100_000])
def test_concatenated_documents_fill_every_sequence_but_the_last(documents_of, length):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "an id that is repeated")]
    cut = concatenate_and_cut(documents_of(rows).repartition(3), tokenizer_json(FILES[1]), end_id=2, length=length)
    pieces, expected = cut.toPandas(), plain(FILES[1])
    stream = pieces.sort_values(["sequence_id", "offset"])
    assert (stream.sequence_id * length + stream.offset).tolist() == np.cumsum([0, *stream.length[:-1]]).tolist()
    documents = []
    for piece in stream.itertuples():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length
        documents += [[]] if piece.start == 0 else []
        assert len(documents[-1]) == piece.start
        documents[-1] += ids
        assert (piece.start + piece.length == piece.doc_tokens) == (documents[-1][-1] == 2)
    assert sorted(documents) == sorted(expected(text) + [2] for _, text in rows)


def test_sequences_name_their_boundaries(documents_of):
    rows = [(1, "one two three"), (2, None), (3, "four five six seven eight")]
    pieces = concatenate_and_cut(documents_of(rows).coalesce(1), tokenizer_json(FILES[1]), end_id=2, length=6)
    found, expected = whole_sequences(pieces).orderBy("sequence_id").collect(), plain(FILES[1])
    ids = [i for _, text in rows for i in expected(text) + [2]]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in found] == [ids[:6], ids[6:]]
    assert [[tuple(b) for b in row.boundaries] for row in found] == [[(0, 1, 0), (4, 2, 0), (5, 3, 0)], [(0, 3, 1)]]
    assert concatenate_and_cut(documents_of([]), tokenizer_json(FILES[1]), 2, 8).count() == 0


def test_token_files_round_trip(spark, documents_of):
    rows = [(k * 7 % 10, t) for k, t in enumerate(TEXTS)] + [(None, "no id")]
    parts = write_token_files(documents_of(rows), run_folder(spark, "tokens"), tokenizer_json(FILES[1]), 1, length=32)
    found, at, expected = read_token_files(parts).orderBy("start").collect(), 0, plain(FILES[1])
    for (doc_id, text), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0])), found, strict=True):
        ids = expected(text) + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)
    first = parts.orderBy("first_token").first()
    ids, mask = TokenFile(first.path).sequence(0)
    assert len(ids) == len(mask) == 32 and mask[0] and not ids.flags.owndata


def test_token_files_of_an_empty_table(spark, documents_of):
    parts = write_token_files(documents_of([]), run_folder(spark, "tokens"), tokenizer_json(FILES[1]), 1)
    assert read_token_files(parts).count() == 0
