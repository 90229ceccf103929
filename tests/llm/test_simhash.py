import random

import numpy as np
import xxhash

from catalogframes.llm.simhash import drop_near_duplicates, near_duplicates, near_links
from catalogframes.operators.components import connected_components

LOWER = {c: c + 32 for c in range(65, 91)}


def groups(nodes, pairs):
    root = {n: n for n in nodes}
    for a, b in pairs:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def fingerprint(text):
    words = "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in (text or "").translate(LOWER)).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    out = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return out - (1 << 64) * (out >> 63)


def test_documents_match_brute_force(docs, rows):
    prints = {r[1]: fingerprint(r[1]) for r in rows}
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    of = {r.doc_id: r for r in found}
    distinct = sorted(set(prints.values()))
    close = [(a, b) for a in distinct for b in distinct if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    root = groups(distinct, close)
    for doc_id, text, *_ in rows:
        assert of[doc_id].fingerprint == prints[text]
        assert of[doc_id].component_id == min((r[0] for r in rows if r[0] is not None and root[prints[r[1]]] == root[prints[text]]), default=None)
    kept = drop_near_duplicates(docs.where("doc_id IS NOT NULL")).select("doc_id").distinct().count()
    assert kept == len({r.component_id for r in found if r.doc_id is not None})


def test_links_connect_what_close_pairs_connect(spark):
    rng = random.Random(1)
    near = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(3000):  # drifting copies, some of which differ on one half alone
        near.append(rng.choice(near[-60:]) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 3))))
    near = np.unique(np.array([x & (1 << 64) - 1 for x in near] + [rng.getrandbits(64) for _ in range(3000)], dtype=np.uint64))
    close = [(i, j) for i in range(len(near)) for j in np.nonzero(np.bitwise_count(near[i] ^ near[:i]) <= 3)[0]]
    parent = list(range(len(near)))

    def top(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, j in close:
        parent[top(i)] = top(int(j))
    links = near_links(spark.createDataFrame([(int(x),) for x in near.view(np.int64)], "f long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert len(close) > len(found) > 0
    signed = near.view(np.int64).tolist()
    pairs = {(top(i), found.get(signed[i], signed[i])) for i in range(len(near))}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_components_of_chains_hubs_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4), (260, 259), (1, 2), (2, 1)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(200, 260)}, 7: 7, 260: 7, 1: 1, 2: 1}


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).count() == 0
