import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedkeeper.llm import mixing, sharding
from feedkeeper.sources.tables import read_table


def smallest_capacity(sizes, shards):
    """By trying every capacity from the smallest that could do."""
    capacity = max(max(sizes), -(-sum(sizes) // shards))
    while True:
        used, filled = 1, 0
        for size in sizes:
            used, filled = (used, filled + size) if filled + size <= capacity else (used + 1, size)
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("shards", [1, 3, 7])
def test_largest_shard_is_as_small_as_the_order_allows(spark, documents, shards):
    texts = ["x" * (i * i % 97) + str(i) for i in range(60)] + ["same"] * 15 + ["", None, "ü" * 20]
    docs = documents([*enumerate(texts), (0, texts[0])])
    rows = sharding.shard_documents(docs, shards).collect()
    filled, slots = Counter(), defaultdict(list)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        filled[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    blocks = docs.select(sharding._block("text", shards).alias("b"), sharding.text_size("text").alias("s")).collect()
    sizes = Counter()
    for block, size in blocks:
        sizes[block] += size
    assert max(filled.values()) == smallest_capacity([sizes[b] for b in sorted(sizes)], shards)
    assert len({r["shard"] for r in rows if r["text_crc32"] == zlib.crc32(b"same")}) == 1


def test_shards_of_a_corpus_are_near_equal(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.1"), "documents")
    sizes = [r[1] for r in sharding.shard_documents(docs, 10).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 10 and max(sizes) < 1.02 * sum(sizes) / 10


def test_one_large_group_leaves_the_other_shards_near_equal(documents):
    docs = documents([*((i, f"{i:050d}") for i in range(4000)), *((5000 + i, "same" * 1000) for i in range(33))])
    sizes = sorted(r[1] for r in sharding.shard_documents(docs, 10).groupBy("shard").sum("size").collect())
    assert len(sizes) == 10 and sizes[-1] == 33 * 4016 and sizes[-2] < 1.02 * sizes[0]


def test_few_texts_fill_all_shards_within_the_smallest_capacity():
    rng = np.random.default_rng(1)
    for _ in range(300):
        sizes, shards = rng.integers(1, rng.choice([5, 50, 900]), rng.integers(1, 60)), int(rng.integers(1, 12))
        alone, cuts = sharding._plan(sizes, shards)
        filled = [sizes[k] for k in alone]
        others = np.delete(np.arange(len(sizes)), alone)
        filled += [sizes[part].sum() for part in np.split(others, np.searchsorted(others, cuts)) if len(part)]
        assert sum(filled) == sizes.sum() and len(filled) == min(shards, len(sizes))
        assert max(filled) <= smallest_capacity(sizes.tolist(), shards)


def test_no_documents(documents):
    none = documents([(1, "a")]).where("false")
    assert sharding.shard_documents(none).collect() == [] and mixing.mix(none).collect() == []
    assert mixing.mixed_documents(none).collect() == []


def shared_out(sizes, weights, budget, most):
    """Deal a budget by weight, again and again, until no target is above its limit."""
    targets, open_ = {}, dict(zip(sizes, weights))
    left = budget * sum(sizes.values())
    while open_:
        share = left / sum(open_.values())
        full = [s for s, w in open_.items() if share * w > most * sizes[s]]
        if not full:
            return targets | {s: share * w for s, w in open_.items()}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def test_mix_meets_its_targets(documents):
    sources = ["b", "a", None, "é", "z"]
    rows = [(i, " ".join(["w"] * (i * 7 % 23)) or None, "en", sources[i * i % 5 if i % 3 else 0]) for i in range(400)]
    docs = documents(rows)
    found = mixing.mix(docs).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    targets = shared_out({s: sizes[s] for s in order}, [(5, 2, 1)[i % 3] for i in range(len(order))], 1.5, 2)
    taken = Counter()
    for r in found:
        source = rows[r["doc_id"]][3]
        assert r["size"] == len((rows[r["doc_id"]][1] or "").split()) and r["taken"] <= 2 * r["size"]
        assert (r["source_size"], r["target"]) == (sizes[source], pytest.approx(targets[source]))
        taken[source] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(found) == sorted(mixing.mix(docs.repartition(3)).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert all(abs(copies[r["doc_id"]] - r["taken"] / r["size"]) <= 0.5 for r in found if r["size"])


def test_better_documents_are_taken_first(documents):
    rows = [(i, "good words here " * 5 if i % 2 else "b#d w*rds h$re " * 5, "en", "ab"[i % 4 == 3]) for i in range(4000)]
    found = mixing.mix(documents(rows), budget=0.5).collect()
    taken = Counter(r["doc_id"] % 2 for r in found if r["taken"] and rows[r["doc_id"]][3] == "a")
    assert taken[1] / 1000 > 1.1 * taken[0] / 2000 > 0
