"""Mix document sources to target weights, in words, by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight; taking documents in the order of
their keys is weighted sampling without replacement. A source whose target exceeds its size is first taken
whole as often as that fits, and the order of keys only decides the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.storage import saved

#: Keys are cut into this many ranges per source, so that only one range of each source needs sorting.
KEY_RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"


def word_count(text: str | Column) -> Column:
    """Number of words, as runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Share of a text's characters that are not markup-like symbols, at least 0.05; 1 for null and empty text."""
    return F.coalesce(F.greatest(1 - F.try_divide(F.regexp_count(text, F.lit(SYMBOL)), F.length(text)), F.lit(0.05)), F.lit(1.0))


def sampling_key(id_col: str | Column, weight: Column, seed: int = 0) -> Column:
    """An exponential draw with rate ``weight``, fixed by the id and ``seed``, so that reruns agree."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    return -F.log(uniform) / weight


def _source_key(source: Column) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add each source's ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn and share ``budget`` times all words. A
    target stops at ``most`` times its source's size, and the excess goes to the others by weight until none is
    above. That level is the largest of the shares per weight found when sources are capped one after another.
    """
    ranked = sizes.withColumn("turn", F.expr("row_number() OVER (ORDER BY source ASC NULLS LAST) - 1"))
    table = F.array(*(F.lit(float(w)) for w in weights))
    ranked = ranked.withColumn("weight", F.get(table, F.pmod("turn", F.lit(len(weights)))))
    ranked = ranked.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    order = "ORDER BY cap / weight, turn"
    level = ranked.withColumn(
        "level",
        F.expr(
            f"({float(budget)}D * sum(source_size) OVER () - (sum(cap) OVER ({order} ROWS UNBOUNDED PRECEDING) - cap))"
            f" / sum(weight) OVER ({order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
        ),
    )
    return level.withColumn("target", F.expr("least(cap, weight * max(level) OVER ())")).select("source", "source_size", "target")


def plan_mix(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """What the mix takes of each source, from rows of (``source``, ``doc_id``, ``size``, ``key``).

    One row per source: ``epochs`` complete passes, then all documents whose (key, id) comes before
    (``cut_key``, ``cut_id``), then ``cut_share`` of the words of the document at that point. A source that needs
    no further words has a null cut. Only the key range that holds the cut is sorted.
    """
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
    ranges = saved(rows.groupBy("source", "range").agg(F.sum("size").alias("size")), "mix-ranges")
    sources = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, most)
    sources = sources.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    sources = saved(sources.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "mix-sources")
    at = _source_key(F.col("source"))
    starts = ranges.withColumn("start", F.expr("sum(size) OVER (PARTITION BY source ORDER BY range) - size")).withColumn("at", at)
    cut = starts.join(sources.select(at.alias("at"), "rest"), "at").where("start < rest AND rest <= start + size")
    cut = saved(cut.select("at", "range", F.col("rest") - F.col("start")).toDF("at", "range", "rest"), "mix-cut-ranges")
    tied = rows.withColumn("at", at).join(cut, ["at", "range"]).groupBy("at", "rest", "key", "doc_id").agg(F.sum("size").alias("size"))
    tied = tied.withColumn("before", F.expr("sum(size) OVER (PARTITION BY at ORDER BY key, doc_id) - size"))
    cuts = tied.where("before < rest AND rest <= before + size").select(
        "at", F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"), ((F.col("rest") - F.col("before")) / F.col("size")).alias("cut_share")
    )
    return saved(sources.drop("rest").withColumn("at", at).join(cuts, "at", "left").drop("source"), "mix-plan")


def _share(key: Column, id_col: Column) -> Column:
    """How much of a document the last, incomplete pass takes, from 0 to 1."""
    tied = (key == F.col("cut_key")) & id_col.eqNullSafe(F.col("cut_id"))
    before = (key < F.col("cut_key")) | ((key == F.col("cut_key")) & (id_col < F.col("cut_id")))
    return F.when(tied, F.col("cut_share")).when(before, 1.0).otherwise(0.0)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Words that the mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    ``size`` counts words; ``taken`` counts repeats and adds up to the source's ``target``, so at most one
    document per source is taken in part. Null texts have no words. Null is a source like any other. Rows that
    repeat an id share one place in the order. An empty table gives an empty result; other columns are ignored.
    """
    text = F.col("text")
    rows = docs.select("doc_id", "source", word_count(text).alias("size"), sampling_key("doc_id", quality_weight(text), seed).alias("key"))
    rows = saved(rows, "mix-rows")
    plan = plan_mix(rows, weights, budget, most)
    taken = F.col("epochs") * F.col("size") + F.round(F.col("size") * _share(F.col("key"), F.col("doc_id")))
    return rows.withColumn("at", _source_key(F.col("source"))).join(plan, "at").select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    Documents stay whole: the one at a source's cut is kept if the mix takes at least half of its words.
    """
    key = sampling_key("doc_id", quality_weight(F.col("text")), seed)
    rows = saved(docs.select("doc_id", "source", word_count("text").alias("size"), key.alias("key")), "mix-rows")
    plan = plan_mix(rows, weights, budget, most).select("at", "epochs", "cut_key", "cut_id", "cut_share")
    copies = F.col("epochs") + F.round(_share(F.col("_doc.key"), F.col("_doc.row.doc_id"))).cast("int")
    keyed = docs.select(F.struct(F.struct(*docs.columns).alias("row"), key.alias("key")).alias("_doc"), _source_key(F.col("source")).alias("at"))
    return keyed.join(plan, "at").select("_doc.row", F.explode(F.sequence(F.lit(0), copies)).alias("copy")).where("copy > 0").select("row.*")
