import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from feedkeeper.llm import resampling, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def drawn_plainly(docs, target, percent, least_words):
    """Weights, scores and ranks with dictionaries and one sort."""
    bucket = lambda feature: crc32(feature.encode()) % 10_000
    held = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    wanted = Counter(bucket(f) for text in target for f in features(text)[1])
    all_held, all_wanted = held.total() + 10_000, wanted.total() + 10_000
    out, order = {}, []
    for doc_id, text in docs:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_held / ((held[b] + 1) * all_wanted))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[doc_id] = [len(found), weight, score, None]
        if len(words) >= least_words:
            order.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(order)[: percent * len(order) // 100], 1):
        out[doc_id][3] = rank
    return out


def test_same_draw_as_a_plain_version(spark, documents):
    docs = [(i, f"Éa Word{i % 7} a-b\x00c {'lorem ipsum ' * (i % 5)} {i % 3}") for i in range(300)]
    docs += [(900, None), (901, ""), (902, "- ..."), (903, "word " * 60_000), (904, "ß" * 300_000), (905, "  ÀB à")]
    target = ["lorem ipsum word1", "a b c", None]
    ours = resampling.resample(documents(docs), spark.createDataFrame([(t,) for t in target], "text string"), 40, 5)
    assert ours.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: list(r[1:]) for r in ours.collect()} == drawn_plainly(docs, target, 40, 5)


def test_places_point_at_the_words_across_blocks():
    text = ("some words, and ä1 more; " * 20_000)[:-2]
    places = [x for block in resampling.word_places(text) for x in block]
    assert len(places) == 100_000 and all(text[start:end] == word for word, (start, end) in places)


def test_blocks_join_to_the_text():
    text = "ab cd " * 50 + "x" * 400 + " end"
    cut = list(texts.blocks(text, re.compile(" "), 7))
    assert "".join(cut) == text and all(block[0] == " " for block in cut[1:])


def test_repeated_and_missing_ids_and_empty_tables(spark, documents):
    text = "one two three four five"
    target = spark.createDataFrame([], "text string")
    rows = resampling.resample(documents([(None, text), (3, text), (3, text), (4, None)]), target, 100, 2).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3] and len(rows) == 4
    assert len({r["score"] for r in rows if r["doc_id"] == 3}) == 1
    assert resampling.resample(documents([]), target).count() == 0
