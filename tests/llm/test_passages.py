import random
from collections import Counter

import pytest

from feedkeeper.llm import passages, suffixes


def covered(texts, length):
    """For each text, the bytes under a string of ``length`` bytes that begins at another place too."""
    counts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    return [
        {i + k for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for k in range(length)} for text in texts
    ]


@pytest.mark.parametrize("seed", range(30))
def test_suffix_order_and_repeats_match_plain_sorting(seed):
    rng = random.Random(seed)
    letters = rng.choice(["a", "ab", "abc\0ÿ"]).encode("latin-1")
    texts = [bytes(rng.choices(letters, k=rng.randrange(40))) for _ in range(rng.randrange(1, 6))]
    buffer, order = suffixes.sorted_suffixes(texts, 3)
    begin, expected = 0, []
    for text in texts:
        expected += [(text[i:], begin + i) for i in range(len(text) - 2)]
        begin += len(text) + 1
    at = {place: suffix for suffix, place in expected}
    assert [at[i] for i in order.tolist()] == sorted(at.values())
    starts = [{int(i) + k for i in found for k in range(3)} for found in suffixes.repeated_starts(texts, 3)]
    assert starts == covered(texts, 3)


@pytest.mark.parametrize("most_compared", [2000, 1])
def test_removal_matches_counting_every_string(documents, monkeypatch, most_compared):
    monkeypatch.setattr(passages, "MOST_COMPARED", most_compared)
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghü", k=rng.randrange(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, short = prose(40), prose(8)
    texts = [prose(30) + shared + prose(rng.randrange(40)) for _ in range(12)] + [prose(20) + short + prose(20) for _ in range(5)]
    edited = texts[0][:150] + "#" + texts[0][151:]
    texts += [texts[0], edited, "a" * 700, "ab" * 300, "", None, "short", prose(60) * 2]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    found = passages.without_repeats(documents(rows), 120).collect()
    data = [(text or "").encode() for _, text in rows]
    expected = Counter()
    for (doc_id, _), text, gone in zip(rows, data, covered(data, 120)):
        expected[doc_id, len(text), len(gone), bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found) == expected
    assert all(r["n_removed"] == sum(s["end"] - s["start"] for s in r["removed"]) for r in found)


def test_long_texts_are_cut_in_pieces_without_losing_matches(monkeypatch):
    monkeypatch.setattr(passages, "_PIECE", 500)
    rng = random.Random(1)
    text = bytes(rng.choices(range(97, 123), k=3000))
    ends = [(start, end) for _, _, start, end in passages.segments(text, 200)]
    strings = [i for start, end in ends for i in range(start, end - 199)]
    assert strings == list(range(len(text) - 199))


def test_no_documents(documents):
    assert passages.without_repeats(documents([(1, "a")]).where("false")).collect() == []
