import random

import numpy as np

from feedkeeper.llm import decontamination


def plain_alignment(a, b):
    best, table = 0, [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = max(0, table[i][j] + (2 if x == y else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
            best = max(best, table[i + 1][j + 1])
    return best


def test_alignment_matches_the_plain_table():
    rng = random.Random(0)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 15))] for _ in range(2))
        assert decontamination.align(np.array(a), np.array(b))[0] == plain_alignment(a, b)


def test_finds_exact_and_edited_copies_only(spark, documents):
    """Made-up benchmark items and documents that quote them, in part with changed words."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    items = [prose(35) for _ in range(20)]
    edited = [w if i % 6 else "changed" for i, w in enumerate(items[1])]
    del edited[10]
    texts = {
        1: prose(100) + items[0] + prose(3000), 2: prose(50) + edited, 3: prose(2000), 4: items[2][:8] + prose(60), 5: [],
        6: [w.upper() + "," for w in items[3]] + prose(9) + items[0],
    }
    docs = documents([*((i, " ".join(t)) for i, t in texts.items()), (7, None), (1, " ".join(texts[1]))])
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (98, "of it"), (99, None), (None, "a b c d")], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], round(r["score"], 1)) for r in decontamination.find_copies(docs, benchmark).collect())
    assert [x[:2] for x in found] == [(1, 0), (1, 0), (2, 1), (6, 0), (6, 3)]
    assert found[0][2] == found[4][2] == 1 and 0.5 < found[2][2] < 1
    clean = decontamination.without_copies(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5, 7]


def test_finds_copies_with_every_third_to_fifth_word_changed(spark, documents):
    """Made-up items; their only copies are the edited ones, so most n-grams of an item occur nowhere."""
    rng = random.Random(5)
    items = [["".join(rng.choices("abcdefgh", k=6)) for _ in range(42)] for _ in range(20)]
    edited = [(i, " ".join(w if k % (3 + i % 3) else f"new{k}" for k, w in enumerate(words))) for i, words in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = decontamination.find_copies(documents(edited), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(20)]


def test_finds_quotes_from_any_part_of_a_long_item():
    """Made-up items; the quotes are less than half of them."""
    rng = random.Random(6)
    prose = lambda n: [b"%05x" % rng.randrange(1 << 20) for _ in range(n)]
    for length, start, quoted in [(59, 0, 26), (59, 33, 26), (300, 166, 134), (300, 100, 20)]:
        item = prose(length)
        text = b" ".join(prose(500) + item[start : start + quoted] + prose(500))
        found = decontamination.Benchmark({1: item}).matches(text, 0.45)
        assert [(i, round(score * length), end) for i, score, end in found] == [(1, quoted, 500 + quoted)]
        assert decontamination.Benchmark({1: item}).matches(b" ".join(prose(500) + item[:6] + prose(500)), 0.45) == []


def test_case_makes_no_difference_in_any_script():
    for text in ("Où est l'Élève Ärger", "Straße nach Łódź", "Мама мыла раму", "ο λόγος της οδού"):
        assert decontamination.split_words(text.upper().encode()) == decontamination.split_words(text.encode())
    assert decontamination.split_words(b"A\xff\xc3 B") == [b"a\xff\xc3", b"b"]  # not UTF-8


def test_items_stay_findable_when_all_their_words_are_common():
    """Made-up items that hold the same text many times over, as do all documents."""
    words = [b"w%d" % k for k in range(30)]
    block = decontamination.Benchmark({i: words for i in range(9)})
    text = b" ".join(words)
    block.leave_out_common({seed: 50 for seed in block.at}, 50)
    assert len(block.matches(text, 0.45)) == 9


def test_large_benchmark_is_searched_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    items = [(i, " ".join(f"item{i}word{k}" for k in range(12))) for i in range(9)]
    docs = documents([(i, text) for i, text in items])
    found = decontamination.find_copies(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(9)]


def test_nothing_to_search(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_copies(documents([(1, "a b c d")]), none).collect() == []
    items = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert decontamination.find_copies(documents([(1, "a")]).where("false"), items).collect() == []
