import re
from collections import Counter, defaultdict

from feedkeeper.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audited_plainly(docs, least_docs, ranks):
    """Every share of every term in every group, in dictionaries."""
    uses, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        groups[lang].add(source)
        uses[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in holders[lang].items() if n >= least_docs)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        of = {s: shares(uses[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(f(of[s][t], of[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-f(of[s][t], whole[t]), t) for t in kept if uses[lang, s][t] and of[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:ranks])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_same_audit_as_a_plain_version(spark, documents):
    docs = [(i, f"Common w{i % 13} é{chr(97 + i % 20)} {'often ' * (i % 4)}", ("en", None, "de")[i % 3], f"s{i % 5}") for i in range(400)]
    docs += [(500, None, "en", "silent"), (501, "unique words", "xx", "a"), (502, None, "xx", None), (503, "common " * 40_000, "en", "s1")]
    docs += docs[:30]
    for ranks in (3, 10):
        found = [tuple(r) for r in divergence.audit_sources(documents(docs), 10, ranks).collect()]
        assert set(found) == audited_plainly(docs, 10, ranks) and len(found) == len(set(found))


def test_counts_passed_on_early_add_up(spark, documents, monkeypatch):
    docs = [(i, f"term{chr(97 + i % 26)} x y {chr(97 + i % 7)}", "en", "s") for i in range(200)]
    whole = sorted(map(tuple, divergence.count_terms(documents(docs)).collect()))
    monkeypatch.setattr(divergence, "_HELD", 3)
    assert sorted(map(tuple, divergence.count_terms(documents(docs)).collect())) == whole


def test_an_empty_table_gives_an_empty_audit(documents):
    assert divergence.audit_sources(documents([])).count() == 0
