"""The whole pipeline over a small corpus with planted copies, leaks and odd rows (all texts are made up)."""

import random

import pytest

import corpus_pipeline
from loanlens.session import run_folder

WORDS = {
    "en": "the river house garden winter morning people street window market bridge letter evening summer forest".split(),
    "de": "der fluss haus garten winter morgen leute straße fenster brücke brief abend sommer wald über".split(),
    "fr": "le fleuve maison jardin hiver matin gens rue fenêtre marché pont lettre soir été forêt".split(),
}


def prose(lang, seed, words=120):
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang], k=words))


def corpus(spark, rows, items):
    """A source folder with these documents and benchmark items; ``score`` and ``item_id`` clash with results."""
    folder = run_folder(spark, "corpus")
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    documents.selectExpr("*", "'x' AS score", "1 AS item_id").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_only_planted_documents_go(spark):
    clean = [(100 * k + n, prose(lang, n), lang) for k, lang in enumerate(WORDS, 1) for n in range(40)]
    item = prose("en", "item", 30)
    planted = [
        (1, None, "en"), (2, "", None), (3, "12 34 !?", "de"),  # no language
        (1001, clean[0][1].replace(" ", "\n"), "en"),  # an exact copy but for white space, as long and with a larger id
        (1002, clean[1][1].upper(), "en"),  # equal words in capital letters
        (1003, f"{prose('en', 'before')} {item} {prose('en', 'after')}", "en"),  # holds a benchmark item
        (None, prose("fr", "no id"), "fr"), (None, f"{prose('en', 'x')} {item}", "en"),  # without an id, one of them leaks
    ]
    source = corpus(spark, clean + planted, [(1, item), (2, None)])
    pieces = corpus_pipeline.run(spark, source).collect()
    found = {p.doc_id for p in pieces}
    assert found == {doc_id for doc_id, *_ in clean} | {None}
    assert len({(p.doc_id, p.piece) for p in pieces}) == len(pieces)


def test_an_empty_corpus_gives_no_pieces(spark):
    assert corpus_pipeline.run(spark, corpus(spark, [], [])).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns(spark, name, stage):
    source = corpus(spark, [(n, prose("en", n), "en") for n in range(6)], [(1, "nothing of the kind")])
    documents = spark.read.parquet(f"{source}/documents.parquet")
    assert stage(spark, documents, source).schema == documents.schema
