import re
from collections import Counter
from math import comb

import pytest

from feedkeeper.llm import rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


TEXTS = [
    None, "", " \t\n ", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "x\ny\nx\n\n\nx ", "  ü é # $$ <b>",
    "ab c a bc ab c a bc", " ".join("abcde" * 40), "one two three four five six seven eight nine ten eleven",
]


def test_measures_match_plain_counting(documents, labels):
    found = rules.judge(documents([*enumerate(TEXTS), (3, TEXTS[3])]), labels([(1, 1, 0), (2, None, None), (2, 0, 0)])).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        words, *_, repeated = expected = plain_measures(TEXTS[r["doc_id"]])
        assert tuple(r)[1:6] == expected
        assert r["base_failed"] == (words < 10 or 100 * repeated > 20 * words)
        assert r["kept"] == (not r["base_failed"])  # far too few labels for any cutoff


@pytest.mark.parametrize("n, k, share", [(10, 0, 0.1), (50, 3, 0.2), (300, 7, 0.01), (40, 40, 0.5)])
def test_binomial_tail(n, k, share):
    assert rules.binomial_tail(n, k, share) == pytest.approx(sum(comb(n, j) * share**j * (1 - share) ** (n - j) for j in range(k + 1)))


def test_cutoffs_keep_rejections_of_good_documents_low(documents, labels):
    """Made-up documents: bad ones have a symbol at every word, few good ones have any."""
    rows = [(i, " ".join(f"w{i}x{k}" + "#" * (i % 3 == 0 or i % 200 == 1) for k in range(20))) for i in range(3000)]
    found = rules.judge(documents(rows), labels([(i, int(i % 3 > 0), 0) for i in range(3000)])).collect()
    good = [r["kept"] for r in found if r["doc_id"] % 3]
    assert 1 - sum(good) / len(good) <= 0.05
    assert not any(r["kept"] for r in found if r["doc_id"] % 3 == 0)


def test_no_documents(documents, labels):
    assert rules.judge(documents([(1, "a")]).where("false"), labels([])).collect() == []
