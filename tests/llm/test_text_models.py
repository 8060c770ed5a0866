"""Language, toxicity and quality models, measured on documents that they were not trained on."""

import os
import zlib

import numpy as np
import pytest

from feedkeeper.llm import languages, quality, samples, toxicity
from feedkeeper.sources.tables import read_table


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


def measured(scored, truth, column):
    """Share of held-out documents whose prediction is right."""
    rows = scored.join(truth, "doc_id").where(samples.held_out()).select(column, "truth").collect()
    assert len(rows) > 300
    return np.mean([row[0] == row[1] for row in rows])


def test_held_out_follows_the_checksum_of_the_id(spark):
    rows = spark.range(50).select("id", samples.held_out("id").alias("out")).collect()
    assert all(row["out"] == (zlib.crc32(str(row["id"]).encode()) % 3 == 1) for row in rows)


def test_languages_of_unseen_documents(corpus):
    docs, _ = corpus
    trees = languages.train(docs, per_language=300)
    found = languages.identify(docs.drop("lang"), trees)
    assert measured(found, docs.selectExpr("doc_id", "lang AS truth"), "lang_pred") > 0.99


def test_code_length_is_that_of_escaping_to_shorter_contexts():
    grams, n = np.unique(np.concatenate(list(languages.grams(b"abab"))), return_counts=True)
    trees = languages.ContextTrees(["x"], [(grams, n.astype(float))])
    a_after_ab, new = [int.from_bytes(gram, "big") for gram in (b"\naba", b"\nabz")]
    assert trees.code_lengths(np.array([a_after_ab], np.uint32))[0, 0] == pytest.approx(1)  # 1 of 1 seen + 1 escape
    # "z" was never seen: escape from contexts of 3, 2, 1 and no bytes, then 8 bits.
    assert trees.code_lengths(np.array([new], np.uint32))[0, 0] == pytest.approx(1 + 1 + 1 + np.log2(6 / 2) + 8)


def test_odd_texts_and_no_training_data(documents):
    docs = documents([(1, None), (2, ""), (3, "123 !!"), (4, "the cat" * 5), (5, "der Hund" * 5, "de", None), (5, None, None, None)])
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.identify(docs, languages.train(docs)).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] in {"en", "de", "und"}
    none = docs.where("false")
    assert languages.identify(none, languages.train(none)).collect() == []
    assert {r["lang_pred"] for r in languages.identify(docs, languages.train(none)).collect()} == {"und"}


def test_long_text_is_read_in_pieces(monkeypatch):
    text = bytes(range(33, 120)) * 20
    whole = np.concatenate(list(languages.grams(text)))
    monkeypatch.setattr(languages, "_CHUNK", 100)
    assert (np.concatenate(list(languages.grams(text))) == whole).all()


def test_toxicity_of_unseen_documents(corpus):
    docs, labels = corpus
    marked = labels.selectExpr("doc_id", "1 - quality AS low_quality", "toxic")
    chain = toxicity.train(docs, marked, ["low_quality", "toxic"])
    scored = toxicity.score_toxicity(docs, chain).selectExpr("doc_id", "CAST(scores[1] >= 0.5 AS INT) AS found")
    assert measured(scored, labels.selectExpr("doc_id", "toxic AS truth"), "found") > 0.97
    clean = labels.where("toxic = 0").selectExpr("doc_id", "toxic AS truth")
    assert measured(scored, clean, "found") > 0.99
    kept = toxicity.without_toxic(docs, chain)
    assert kept.columns == docs.columns
    assert kept.count() == scored.where("found = 0").count()


def test_later_categories_see_earlier_ones():
    rng = np.random.default_rng(0)
    first = rng.integers(0, 2, 300)
    texts = [f"{'bad' if y else 'fine'} word{i % 7}" for i, y in enumerate(first)]
    chain = toxicity.ClassifierChain(["one", "two"]).fit(texts, np.column_stack([first, first]).astype(float))
    assert len(chain.weights[1]) == len(chain.columns[1]) + 2  # its features, the first category and the constant
    assert min(chain.score("bad luck")) > 0.9 and max(chain.score("fine day")) < 0.1


def test_quality_of_unseen_documents(corpus):
    docs, labels = corpus
    network = quality.train(docs, labels, rows=1500)
    scored = quality.score_quality(docs, network).selectExpr("doc_id", "CAST(score >= 0.5 AS INT) AS found")
    assert measured(scored, labels.selectExpr("doc_id", "quality AS truth"), "found") > 0.97


def test_network_reads_long_texts_whole(monkeypatch):
    network = quality.ByteNetwork()
    text = b"plain text again and again, " * 40 + b"#### $$$$ ####" + b" and so on" * 50
    whole = network.score(text)
    assert whole != network.score(text.replace(b"#", b"a").replace(b"$", b"b"))
    monkeypatch.setattr(quality, "_PIECE", 512)
    assert network.score(text) == pytest.approx(whole, abs=1e-5)


def test_models_without_labels_or_texts(documents, labels):
    docs, none = documents([(1, None), (2, ""), (3, "a b c")]), labels([]).select("doc_id", "quality", "toxic")
    scores = {r["score"] for r in quality.score_quality(docs, quality.train(docs, none)).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1
    chain = toxicity.train(docs, none, ["toxic"])
    assert all(r["scores"][0] < 0.01 for r in toxicity.score_toxicity(docs, chain).collect())
    one_label = labels([(i, 1, None) for i in range(9)])
    assert quality.score_quality(docs, quality.train(docs, one_label)).count() == 3


def test_training_texts_are_bounded_in_bytes(documents, labels, monkeypatch):
    docs, marks = documents([(i, "x" * 1000) for i in range(90)]), labels([(i, i % 2, 0) for i in range(90)])
    whole = samples.labelled_sample(docs, marks, ["quality"], 50)
    monkeypatch.setattr(samples, "SAMPLED_BYTES", 10_500)
    part = samples.labelled_sample(docs, marks, ["quality"], 50)
    assert len(whole) == 50 and len(part) == 10 and set(part["doc_id"]) < set(whole["doc_id"])


def test_features_for_unseen_documents_are_chosen_without_their_labels(monkeypatch):
    """Made-up texts whose words are all their own: nothing can be learned about an unseen one."""
    seen = []
    choose = toxicity._told_apart
    monkeypatch.setattr(toxicity, "_told_apart", lambda counts, marks, most: seen.append(len(counts)) or choose(counts, marks, most))
    marks = np.array([[i % 2, i % 2] for i in range(50)], float)
    toxicity.ClassifierChain(["first", "second"]).fit([f"w{'abcdefghij'[i % 10]}{'klmno'[i // 10]}" for i in range(50)], marks)
    assert seen == [50] + [40] * toxicity.FOLDS
