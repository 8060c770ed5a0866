"""Audit how the sources of a language differ in their words.

Each source of a language, and the language as a whole, gives every common term a smoothed share in parts per
billion. Two shares p and q differ by (p - q)² / (p + q). Sources are compared with each other over all terms;
for each source, the terms that it uses more than its language are ranked.

A term's difference depends only on how often the source and the language use it. Terms are therefore grouped
into cells of equal counts: the few cells that reach the top ranks are found first, and only their terms are listed.
All arithmetic is in whole numbers, so results do not depend on the order of summing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.storage import saved
from feedkeeper.llm.texts import blocks, lower_ascii

#: Runs of letters, where every character beyond ASCII counts as one.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATOR = re.compile(r"[\x00-\x40\x5B-\x60\x7B-\x7F]")
#: Counts that a task holds before it passes them on.
_HELD = 200_000
#: Shares compared at once.
_COMPARED = 1 << 20


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term`` with its ``n`` occurrences and the number of ``docs`` that hold it; null is ''."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, holders) in found.items():
                columns = [[lang] * len(uses), [source] * len(uses), list(uses), list(uses.values()), [holders[x] for x in uses]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                uses, holders = found.setdefault((lang, source), (Counter(), Counter()))
                seen: set[str] = set()
                for block in blocks(lower_ascii(text), _SEPARATOR):
                    terms = TERM.findall(block)
                    uses.update(terms)
                    seen.update(terms)
                holders.update(seen)
                if len(uses) > _HELD:
                    yield from passed_on()
            if sum(len(uses) for uses, _ in found.values()) > _HELD:
                yield from passed_on()
        yield from (batch for batch in passed_on() if batch.num_rows)

    texts = docs.where("text IS NOT NULL").select(_named("lang"), _named("source"), F.col("text").cast("binary"))
    partial = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _named(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def share(count: str, total: str) -> Column:
    """Parts per billion of a term used ``count`` times among ``total`` uses of ``terms`` terms, smoothed, at least 1."""
    return F.expr(f"1 + CAST(1000000000 AS DECIMAL(12, 0)) * ({count} + 2) DIV ({total} + 2 * terms)")


def difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV ({p} + {q})")


def audit_sources(docs: DataFrame, least_docs: int = 10, ranks: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms found in at least ``least_docs`` of its documents.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` ranks all other sources
    of the language by their difference from the source, summed over all terms. Part ``term`` lists the ``ranks``
    terms that the source uses more than its language with the largest difference. Ties go to the smaller item in
    UTF-8 order. Null texts, languages and sources count as empty ones. Sources without any term take part in pairs;
    a language without terms has differences of 0. Repeated rows count as often as they occur. An empty table gives
    an empty result; other columns are ignored.
    """
    counts = saved(count_terms(docs), "divergence-terms")
    of_term = "OVER (PARTITION BY lang, term)"
    kept = counts.selectExpr("lang", "source", "term", "n", f"sum(n) {of_term} AS lang_n", f"sum(docs) {of_term} AS docs")
    kept = saved(kept.where(F.col("docs") >= least_docs).drop("docs"), "divergence-kept")
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    groups = docs.select(_named("lang"), _named("source")).distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = saved(groups.fillna(0, ["total", "lang_total", "terms"]), "divergence-groups")
    return rank_pairs(kept, groups).unionByName(rank_terms(kept, groups, ranks))


def rank_terms(kept: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    """Per source, the ``ranks`` terms of largest difference among those that it uses more than its language."""
    group = ["lang", "source"]
    cells = kept.groupBy(*group, "n", "lang_n").count().join(groups, group)
    cells = cells.withColumn("p", share("n", "total")).withColumn("q", share("lang_n", "lang_total")).where("p > q")
    cells = cells.withColumn("value", difference("p", "q"))
    values = cells.groupBy(*group, "value").agg(F.sum("count").alias("count"), F.collect_list(F.struct("n", "lang_n")).alias("cells"))
    before = "sum(count) OVER (PARTITION BY lang, source ORDER BY value DESC) - count"
    reached = values.withColumn("before", F.expr(before)).where(F.col("before") < ranks)
    reached = reached.select(*group, "value", "before", F.inline("cells"))
    listed = kept.join(reached, [*group, "n", "lang_n"]).withColumn("place", F.expr("row_number() OVER (PARTITION BY lang, source, value ORDER BY term)"))
    listed = listed.where(F.col("place") <= ranks).withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= ranks)
    return listed.select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def rank_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Per source, all other sources of its language by their difference, summed over all terms.

    Tasks hold the names and shares of all sources of a language; the result has a row for each pair of them.
    """
    group = ["lang", "source"]
    unused = groups.where("terms > 0").withColumn("n", F.lit(0)).select(*group, share("n", "total").alias("p"))
    sources: dict[str, dict[str, int]] = {}
    for lang, source, p in unused.orderBy(*group).collect():
        sources.setdefault(lang, {})[source] = p

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: {source: k for k, source in enumerate(of)} for lang, of in sources.items()}
        sums = {lang: np.zeros((len(of), len(of)), np.int64) for lang, of in sources.items()}
        for batch in batches:
            rows: dict[str, list[list[dict]]] = {}
            for lang, shares in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows.setdefault(lang, []).append(shares)
            for lang, terms in rows.items():
                step = max(1, _COMPARED // len(place[lang]))
                for start in range(0, len(terms), step):
                    some = terms[start : start + step]
                    table = np.tile(np.array(list(sources[lang].values()), np.int64), (len(some), 1))
                    for row, shares in zip(table, some):
                        for x in shares:
                            row[place[lang][x["source"]]] = x["p"]
                    for k in range(table.shape[1]):
                        one = table[:, k : k + 1]
                        sums[lang][k] += ((table - one) ** 2 // (table + one)).sum(0)
        for lang, found in sums.items():
            names = list(sources[lang])
            columns = [[lang] * found.size, np.repeat(names, len(names)).tolist(), names * len(names), found.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["lang", "source", "item", "value"])

    shares = kept.join(groups, group).withColumn("p", share("n", "total"))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("shares")).select("lang", "shares")
    summed = by_term.mapInArrow(run, "lang string, source string, item string, value long").groupBy(*group, "item").agg(F.sum("value").alias("value"))
    pairs = groups.select(*group).join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    valued = pairs.join(summed, [*group, "item"], "left").fillna(0, ["value"])
    rank = F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)")
    return valued.select(*group, F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
