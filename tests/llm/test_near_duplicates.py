import random

import numpy as np
import pytest
import xxhash

from feedkeeper.llm import components, simhash


def components_of(nodes, linked):
    """Smallest node that each node reaches, by plain search."""
    root = {}
    for start in sorted(nodes):
        todo = [start] if start not in root else []
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += [other for other in nodes if other not in root and linked(node, other)]
    return root


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c d", "Ünder Über a b", "x y z " * 50])
def test_fingerprint_counts_bits_of_shingle_hashes(text):
    assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("most_paired", [64, 2])
@pytest.mark.parametrize("distance", [1, 2])
def test_links_reach_what_all_pairs_reach(spark, monkeypatch, distance, most_paired):
    monkeypatch.setattr(simhash, "MOST_PAIRED", most_paired)
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for _ in range(400):  # chains and clusters around the first ones
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    frame = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fp long")
    found = components.connected_components(simhash.linked_fingerprints(frame, distance)).collect()
    want = components_of(prints, lambda a, b: (a ^ b).bit_count() <= distance)
    groups = {}
    for row in found:
        groups.setdefault(row["root"], set()).add(row["node"] % 2**64)
    expected = {}
    for node, root in want.items():
        expected.setdefault(root, set()).add(node)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_thresholds_leave_no_pair_out():
    sample = np.random.default_rng(0).integers(0, 2**63, 500).astype(np.uint64)
    for total in (500, 10**6, 10**10):
        for distance in (1, 2):
            layout = simhash.plan_parts(sample, total, distance)
            assert sum(threshold for _, threshold in layout) == distance - len(layout) + 1
            assert sorted(bit for bits, _ in layout for bit in bits) == list(range(64))


def test_documents_get_the_smallest_id_of_their_group(documents):
    base = " ".join(f"word{i}" for i in range(400))
    docs = documents([(5, base), (3, base), (9, base.upper()), (9, base.upper()), (1, "something else entirely"), (7, None), (8, " ")])
    found = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert found == [(1, 1), (3, 3), (5, 3), (7, 7), (8, 7), (9, 3), (9, 3)]
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 7]


def test_documents_without_an_id_stay_unless_they_are_copies(documents):
    docs = documents([(1, "one two three four"), (None, "one two three four"), (None, "something else"), (None, "something else"), (None, None)])
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [(0, ""), (0, "something else"), (1, "one two three four")]


def test_no_documents(documents):
    assert simhash.near_duplicates(documents([(1, "a")]).where("false")).collect() == []
    assert simhash.near_duplicates(documents([(1, "a")])).collect()[0]["component_id"] == 1


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (7, None)], "x long, y long")
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)}
