"""Quality rules whose cutoffs keep the share of good documents they reject below a limit.

Each rule rejects documents whose value is above a cutoff. Cutoffs are chosen on labelled documents, apart for
short, medium and long texts: going from the most lenient cutoff to stricter ones, a cutoff is accepted while an
exact binomial test shows that it rejects fewer good documents than allowed. Trying cutoffs in a fixed order and
stopping at the first failure needs no correction within a rule; across rules and lengths the allowed error is
divided by their number. Too few labels for a test mean that a rule rejects nothing there.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.mixing import SYMBOL, WORD
from feedkeeper.llm.storage import saved

WINDOW = 5
#: Rules by name: the value that counts as bad when high (null without words), and its cutoffs from strict to lenient.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols_per_word": ("n_symbols / nullif(n_words, 0)", [k / 20 for k in range(1, 61)]),
    "repeated_words": ("n_repeat_words / nullif(n_words, 0)", [k / 100 for k in range(1, 21)]),
    "repeated_lines": ("n_dup_lines / nullif(n_words, 0)", [k / 200 for k in range(1, 41)]),
    "word_length": ("word_chars / nullif(n_words, 0)", [k / 4 for k in range(16, 121)]),
}
#: Texts of fewer words than each of these, and the rest, are tested apart.
LENGTHS = (100, 1000)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more in the text, the first included."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(found: Column) -> Column:
        """Words under repeated windows, from all windows' hashes: equal ones are neighbours once sorted."""
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, k + 1)["h"]).eqNullSafe(True))
            return F.array_sort(F.transform(same, lambda x: x["i"]))

        def add(state: Column, i: Column) -> Column:
            return F.struct((state["n"] + F.least(F.lit(WINDOW), i - state["last"])).alias("n"), i.alias("last"))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(_let(ordered, repeated), start, add, lambda state: state["n"])

    return _let(windows, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the rules look at: words, their characters, symbols, repeated lines and words.

    Words are runs without ASCII white space. A line counts as repeated if it has a word and equals an earlier
    one. Null texts have none of these.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    of_words = _let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda words: F.struct(
            F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"), _repeated_words(words).alias("n_repeat_words")
        ),
    )
    measured = docs.select(
        "doc_id", of_words.alias("of_words"), F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
    )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flat = measured.select("doc_id", "of_words.*", "n_symbols", "n_dup_lines")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return flat.select("doc_id", *(F.col(x).cast("long").alias(x) for x in names), failed.alias("base_failed"))


def binomial_tail(n: int, k: int, share: float) -> float:
    """Chance of ``k`` or fewer hits in ``n`` draws that hit with probability ``share``."""
    total, j = 0.0, k
    while j >= 0:
        term = math.exp(
            math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(share) + (n - j) * math.log1p(-share)
        )
        total += term
        if j < n * share and term <= total * 1e-17:
            break
        j -= 1
    return min(total, 1.0)


def _length_class() -> Column:
    return reduce(lambda found, words: found + (F.col("n_words") >= words).cast("int"), LENGTHS, F.lit(0))


def _number_below(value: Column, cutoffs: list[float]) -> Column:
    """How many of the cutoffs a value is above."""
    return F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda cutoff: value > cutoff))


def choose_cutoffs(good: DataFrame, most_rejected: float = 0.05, error: float = 0.05) -> dict[tuple[int, str], float]:
    """The strictest cutoff per length class and rule that the test accepts, from measures of good documents.

    With probability ``1 - error``, all rules together reject at most ``most_rejected`` of the good documents of
    every length class. Only counts per class, rule and cutoff reach the driver.
    """
    places = [
        F.struct(F.lit(name).alias("rule"), _number_below(F.expr(value), cutoffs).alias("above"))
        for name, (value, cutoffs) in RULES.items()
    ]
    each = good.where("n_words > 0").select(_length_class().alias("length"), F.explode(F.array(*places)).alias("at"))
    counts: dict[tuple[int, str], dict[int, int]] = {}
    for row in each.groupBy("length", "at.rule", "at.above").count().collect():
        counts.setdefault((row["length"], row["rule"]), {})[row["above"]] = row["count"]
    chosen = {}
    for (length, rule), above in counts.items():
        cutoffs, n, rejected = RULES[rule][1], sum(above.values()), 0
        for place in range(len(cutoffs), 0, -1):  # documents above `place` cutoffs are above the place-th
            rejected += above.get(place, 0)
            if binomial_tail(n, rejected, most_rejected / len(RULES)) > error / (len(RULES) * (len(LENGTHS) + 1)):
                break
            chosen[length, rule] = cutoffs[place - 1]
    return chosen


def judge(docs: DataFrame, labels: DataFrame, most_rejected: float = 0.05, error: float = 0.05) -> DataFrame:
    """The measures of every row of ``docs`` and whether it is ``kept``.

    Texts under 10 words or with over 20% repeated words fail in any case (``base_failed``); the others are kept
    unless a rule's value is above its cutoff. ``labels`` says which documents are good (``quality`` 1); rows with a
    null there are ignored. Repeated rows come back repeated; an empty table gives an empty result.
    """
    measured = saved(text_measures(docs), "text-measures")
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = choose_cutoffs(measured.where("NOT base_failed").join(good, "doc_id", "left_semi"), most_rejected, error)
    broken = [(_length_class() == length) & (F.expr(RULES[rule][0]) > cutoff) for (length, rule), cutoff in sorted(cutoffs.items())]
    rejected = reduce(lambda a, b: a | b, broken, F.lit(False))
    return measured.withColumn("kept", ~F.col("base_failed") & ~rejected)
