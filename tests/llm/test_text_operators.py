"""Classifiers by held-out accuracy, searches by brute force, page text by example.

All texts, insults, addresses and card numbers here are made up for the tests.
"""

import os
import random
import re
import time

import numpy as np
import pytest

from conftest import data_root
from loanlens.llm import jobs, language, quality, toxicity
from loanlens.llm.decontaminate import Benchmark, MultiIndex, contaminated, similarity, words_of
from loanlens.llm.html_text import extract_text, render
from loanlens.llm.personal_data import EXACT, anchors, find_personal_data, find_spans, luhn
from loanlens.llm.training import labelled_texts

ODD_ROWS = [(1, None), (2, ""), (3, "12 !!"), (4, "the " * 60_000), (5, "x"), (5, "x"), (None, "the cat")]


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.1")


def _labelled(found, spark, tables, name):
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).select("doc_id", name)
    rows = found.where("held_out").join(labels, "doc_id").dropna().toPandas()
    return rows[name].to_numpy(), rows["score"].to_numpy(), rows["predicted"].to_numpy()


def test_quality_on_held_out_documents(spark, tables):
    truth, score, predicted = _labelled(jobs.score_quality(spark, tables), spark, tables, "quality")
    assert ((score >= 0) & (score <= 1)).all()
    assert predicted[truth == 1].mean() > 0.98
    assert predicted[truth == 0].mean() < 0.1


def test_toxicity_on_held_out_documents(spark, tables):
    truth, score, predicted = _labelled(jobs.score_toxicity(spark, tables), spark, tables, "toxic")
    assert ((score >= 0) & (score <= 1)).all()
    assert predicted[truth == 1].mean() > 0.8
    assert predicted[truth == 0].mean() < 0.02


def test_language_on_held_out_documents(spark, tables):
    truth = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    found = jobs.predict_language(spark, tables).where("held_out").join(truth, "doc_id").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98
    assert found.accepted.mean() > 0.99


def test_rare_languages_are_learned(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text", "IF(id % 4000 = 7, 'rare', 'common') AS lang")
    assert "rare" in jobs.language_model(rows).languages
    labels = rows.selectExpr("doc_id", "lang AS label")
    _, drawn = labelled_texts(rows, labels, size=60, longest=9, evenly=True)
    assert len(drawn) == 60 and (drawn == "rare").sum() == 5


def test_classifiers_on_odd_rows(documents_of):
    good, bad = ["the cat sat on the mat today"] * 30, ["idiot idiot idiot idiot ***"] * 30
    texts, labels = good + bad, np.array([1] * 30 + [0] * 30)
    rows = documents_of(ODD_ROWS)
    results = [
        quality.score_quality(rows, quality.train(texts, labels)),
        toxicity.score_toxicity(rows, toxicity.train(texts, 1 - labels)),
        language.identify_language(rows, language.train(texts, np.array(["aa"] * 30 + ["bb"] * 30))),
    ]
    for result in results:
        found = result.toPandas()
        assert len(found) == len(ODD_ROWS)
        assert found.score.between(0, 1).all()
    assert found.set_index("doc_id").lang_pred.loc[[1, 2, 3]].tolist() == ["und"] * 3


def test_models_without_examples_still_score():
    none = np.empty(0, int)
    assert 0 <= quality.train([], none).probabilities(["x"])[0] <= 1
    assert 0 <= toxicity.train([], none).score("x") <= 1
    assert language.train([], np.empty(0, str)).predict("x") == ("und", 0.0)


def test_label_model_trusts_better_voters():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.3
    rates = [(0.01, 0.6), (0.02, 0.5), (0.3, 0.35)]
    votes = np.stack([np.where(truth, rng.random(4000) < b, rng.random(4000) < a) for a, b in rates], axis=1).astype(float)
    chance, found, _ = toxicity.label_model(votes, np.where(votes[:, 0] > 0, 0.9, 0.1))
    assert found[1, 0] / found[0, 0] > 5 * found[1, 2] / found[0, 2]
    assert chance[truth].mean() > 2 * chance[~truth].mean()


def test_long_texts_do_not_hide_word_families():
    passage = "grumbolo and grumbola"  # insults made up for the test
    rest = " ".join("".join(chr(97 + int(d)) for d in str(k)) for k in range(5_000))
    assert "grumb*" in toxicity.words_of(passage)
    assert "grumb*" in toxicity.words_of(f"{rest} {passage} {rest}")
    assert "grumb*" not in toxicity.words_of(f"grumbolo {rest} grumbola")


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plainly(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": lambda: True,
            "ip": lambda: all(int(p) <= 255 for p in found.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_personal_data_matches_plain_patterns():
    rng, automaton = random.Random(4), anchors()
    for _ in range(20_000):
        text = "".join(rng.choice("1234567890 .-+()@a.c%é1111@..  4") for _ in range(rng.randint(1, 50)))
        assert [s for s in find_spans(text, automaton) if s[0] in EXACT] == _plainly(text)


def test_cued_identifiers():
    text = "IBAN: DE89 3704 0044 0532 0130 00, SSN 123-45-6789, account no. 12345678 at https://joe:pw@x.test/"
    found = {kind: text[a:b] for kind, a, b in find_spans(text, anchors())}
    assert found["iban"].startswith("DE89") and found["ssn"] == "123-45-6789"
    assert found["account"] == "12345678" and found["login"] == "joe:pw"


@pytest.mark.parametrize(
    ("text", "kind", "identifier"),  # all made up for the test
    [
        ("İ IBAN DE89370400440532013000 is mine", "iban", "DE89370400440532013000"),
        ("my Iban is gb82 west 1234 5698 7654 32 and yours", "iban", "gb82 west 1234 5698 7654 32"),
        ("IBAN NO9386011117947 5 times", "iban", "NO9386011117947"),
        ("Social Security Number: 123-45-6789", "ssn", "123-45-6789"),
        ("Account Number: 12345678", "account", "12345678"),
        ("Passport No: 123456789", "account", "123456789"),
        ("PASSPORT NO1234567", "account", "NO1234567"),
        ('the token = "2abc3ff2ca8fb1e4" From', "secret", "2abc3ff2ca8fb1e4"),
        ('{"API_KEY": "k-12345678"}', "secret", "k-12345678"),
        ("my password: horse42battery. Thanks", "secret", "horse42battery"),
        ("secret key=a1b2c3d4e5", "secret", "a1b2c3d4e5"),
    ],
)
def test_cued_identifiers_in_running_text(text, kind, identifier):
    assert [text[a:b] for k, a, b in find_spans(text, anchors()) if k == kind] == [identifier]


def test_words_about_secrets_are_none():
    text = "Password: required; the tokens 12345abcde; secret = unbelievable, token: 1234567890"
    assert find_spans(text, anchors()) == []


def test_a_long_run_of_cues_is_read_once():
    began = time.perf_counter()
    assert len(find_spans("token=" * 300_000 + "1", anchors())) == 1
    assert time.perf_counter() - began < 10


def test_personal_data_of_odd_rows(documents_of):
    found = find_personal_data(documents_of(ODD_ROWS)).collect()
    assert len(found) == len(ODD_ROWS) and {r.spans for r in found} == {""}


def test_multi_index_finds_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**63, 300, dtype=np.uint64)
    for radius in (3, 12, 20):
        index = MultiIndex(values, radius)
        for value in values[:20]:
            near = value ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, radius, replace=False)))
            expected = {k for k, v in enumerate(values.tolist()) if (v ^ int(near)).bit_count() <= radius}
            assert {row for row, _ in index.near(near)} == expected


def test_contamination_matches_brute_force(spark, documents_of):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(400)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(3, 40)))) for k in range(30)]
    rows = []
    for k in range(200):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        passage = words_of(items[k % 30][1])
        for _ in range(k % 4):  # up to three changed words
            passage[rng.randrange(len(passage))] = "changed"
        rows.append((k, " ".join([*words, *passage, *words[:9]])))
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(documents_of([*rows, (999, None), (998, "")]), benchmark).collect()}

    index, expected = Benchmark(items, 5, 0.8, 20), set()
    lengths = {item_id: len(words_of(text)) for item_id, text in items}
    for doc_id, text in rows:
        codes = index.codes(words_of(text))
        for item_id, own in zip(index.ids, index.items):
            shingles = index.shingles(codes, min(5, lengths[item_id]))
            width = min(len(own), len(shingles))
            best = max(similarity(shingles[s : s + width], own) for s in range(len(shingles) - width + 1))
            if best >= 0.8:
                expected.add((doc_id, item_id))
    assert found <= expected
    assert len(found) >= 0.98 * len(expected)  # a similar window may lie beyond the bit radius


def test_short_items_are_found_in_longer_documents():
    index = Benchmark([(7, "Blue whale song"), (8, "blue whale song"), (9, "whale")], 5, 0.8, 20)
    assert index.matches("A blue whale: song of the blue whale song") == [(7, 1, 3, 1.0, 0), (8, 1, 3, 1.0, 0), (9, 2, 1, 1.0, 0)]
    assert index.matches("song of a blue bird, whale-less") == [(9, 5, 1, 1.0, 0)]
    assert index.matches("blue") == []


PAGE = """<html><head><title>T</title><script>x</script></head><body>Hi <b>you</b>,<i> there</i><p>One<p>Two<br>lines
<span hidden>no</span><ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul><table><tr><th>Name<th>Qty<tr><td>apple<td>3
<tr><td>kiwi<td>12</table><pre>a  b
  c</pre><div style="display: none">no</div><div>end &eacute;</div>"""
PAGE_TEXT = """Hi you, there

One

Two
lines

- a
- b
  1. x
  2. y
- c

Name   Qty
apple  3
kiwi   12

a  b
  c

end é"""


def test_page_text_layout():
    assert render(PAGE) == PAGE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><p>shown",
        "<head><script>x</script>\n<style>y</style> shown",
        "<head><template><p>no</template><noscript><img></noscript><div>shown</div><title>T</title>",
        "<title>T<body>shown",
        "<head><title>T<body>shown",
        "<body><svg width=1 />shown",
        "<div><math/><svg><path/><text>no</text></svg>shown</div>",
    ],
)
def test_pages_that_leave_out_tags_keep_their_text(page):
    assert render(page) == "shown"


def test_odd_pages(spark):
    pages = ["", "<", "a<b", "<div>" * 20_000 + "deep", "<![if x]>kept<![endif]>", "</p></td>x", "<td>cell", "\x00&#0;"]
    rows = spark.createDataFrame([(k, p) for k, p in enumerate([None, *pages])], "page_id bigint, html string")
    found = {r.page_id: r.text for r in extract_text(rows.selectExpr("*", "'old' AS text")).collect()}
    assert found[0] == found[1] == "" and found[4] == "deep" and found[5] == "kept"
    assert found[6] == "x" and found[7] == "cell"


def columns_of(text: str, *values: str) -> list[int]:
    """At which column of its line each value begins."""
    return [next(line.index(value) for line in text.split("\n") if value in line) for value in values]


def test_table_values_stay_in_their_columns():
    long = " ".join(f"word{k}" for k in range(70))
    rows = [("Name", "Note", "Sum"), ("Ann", long, "$1"), ("Bo", "two<br>lines", "$2"), ("<p>Cy</p><p>Lee</p>", "", "$3")]
    cells = "".join(f"<tr>{''.join(f'<td>{c}</td>' for c in row)}</tr>" for row in rows)
    text = render(f"<table>{cells}</table>")
    assert len(set(columns_of(text, "Sum", "$1", "$2", "$3"))) == 1
    assert columns_of(text, "Note", "word0", "two", "lines") == [columns_of(text, "Note")[0]] * 4
    assert [w for w in text.split() if w.startswith("word")] == long.split()
    last = render(f"<table><tr><td>a<td>{long}<tr><td>b<td>c</table>")
    assert last == f"a  {long}\nb  c"


def test_cells_over_several_rows_and_columns():
    text = render("""<table><tr><th rowspan=2>Year<th colspan=2>Loans<th>End<tr><td>new<td>old<td>e1
        <tr><td>2019<td>5<td>6<td>e2<tr><td rowspan=0>2020<td colspan=x>7<td>8<td>e3<tr><td>9<td>10<td>e4</table>""")
    assert text == "\n".join([
        "Year  Loans       End", "      new    old  e1", "2019  5      6    e2", "2020  7      8    e3", "      9      10   e4"])
    wide = render(f"<table><tr><td colspan=150>a<td>b<tr>{'<td>'.join([''] + ['c'] * 150)}<td>d</table>").split("\n")
    assert wide[0].index("b") == wide[1].index("d")
    assert render("<table><tr><td><table><tr><td>a<td>b</table><td>c</table>") == "a  b\nc"


def test_list_numbers_follow_the_page():
    assert render("<ol start=5><li>a<li value=9>b<li>c</ol>") == "5. a\n9. b\n10. c"
    deep = render("<ul><li>x" * 25 + "</ul>" * 25).split("\n")
    assert deep[-1] == "  " * 24 + "- x"


def test_signs_without_letters_have_no_language():
    model = language.train(["the cat and the dog"] * 5 + ["le chat et le chien"] * 5, np.array(["en"] * 5 + ["fr"] * 5))
    assert [model.predict(t)[0] for t in ("½ ² ①", "12 _ !", "")] == ["und"] * 3
    assert model.predict("½ the dog")[0] == "en"


def test_a_million_digits_take_little_time(spark):
    rows = spark.createDataFrame([(1, "1" * 1_000_000 + " 10.0.0.7 a")], "doc_id bigint, text string")
    begun = time.monotonic()
    assert [r.exact_spans for r in find_personal_data(rows).collect()] == ["ip:1000001:1000009"]
    assert time.monotonic() - begun < 60
