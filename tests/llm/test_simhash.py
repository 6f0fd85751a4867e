"""Fingerprints, close links and groups against plain comparisons of all pairs."""

import random
import re

import numpy as np
import xxhash

from strata.llm import components, simhash


def plain_fingerprint(text, n=3):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, linked):
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                low = min(group[a], group[b])
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = low
                    changed = True
    return group


def test_fingerprints():
    for text in ["", " \n", "One", "two Words", "a b c", "Ä b c a b c a b c", "x " * 500, "É b   c d e"]:
        assert simhash.text_fingerprint(text) == plain_fingerprint(text)


def test_close_links_lose_no_group(spark):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 2 ** 64 - 1}
    for p in list(prints)[:40]:
        for _ in range(4):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
            if rng.random() < 0.3:
                p ^= 7 << rng.randrange(60)
                prints.add(p)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long").repartition(5)
    links = simhash.close_links(frame, tile_rows=3)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    want = plain_groups(signed, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2)
    by_group = {}
    for p in signed:
        by_group.setdefault(want[p], set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in by_group.values())
    assert len({g.pop() for g in by_group.values()}) == len(set(want.values()))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (7, 6)]
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(301)}) == 1
    assert len({found[i] for i in range(1000, 1100)}) == 1
    assert len(found) == 401 and len(set(found.values())) == 2


def test_groups_of_documents_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base + " tail"), (9, base.upper()), (8, "unlike the others here"), (2, None), (1, ""),
            (8, "unlike the others here"), (None, " "), (4, "words of its own, and more of them")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int").repartition(3)
    prints = [(i, plain_fingerprint(t or "")) for i, t in rows]
    group = plain_groups([p for _, p in prints], lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {g: min(i for i, p in prints if group[p] == g and i is not None) for g in group.values()}
    got = [(r.doc_id, r.fingerprint & (2 ** 64 - 1), r.component_id)
           for r in simhash.find_near_duplicates(docs).collect()]
    assert sorted(got, key=repr) == sorted([(i, p, smallest[group[p]]) for i, p in prints], key=repr)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {*smallest.values(), None}
    assert simhash.find_near_duplicates(docs.where("false")).count() == 0


def test_every_document_has_a_group(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = simhash.near_duplicate_documents(spark, sf0001).collect()
    assert len(rows) == len(docs)
    assert all(r.fingerprint == f"{plain_fingerprint(docs[r.doc_id] or ''):016x}" for r in rows)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    values = sorted(set(prints.values()))
    group = plain_groups(values, lambda a, b: (a ^ b).bit_count() <= 2)
    low = {}
    for i, p in prints.items():
        low[group[p]] = min(i, low.get(group[p], i))
    assert all(r.component_id == low[group[prints[r.doc_id]]] for r in rows)
