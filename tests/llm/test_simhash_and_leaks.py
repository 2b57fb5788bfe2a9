"""Near duplicates and benchmark passages against brute force, on rows made up for the test."""

import random

import numpy as np

from promiseflow.llm import components, decontamination, simhash

random.seed(11)
VOCAB = [f"{a}{b}" for a in "bcdfghjklm" for b in ("a", "en", "ot", "is", "É")]


def roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if x[0] is not None and x[0] != x[1]]
    assert found == roots({n for x in real for n in x}, real)


def brute_links(bits, distance=3):
    b = np.array(bits, np.uint64)
    return [(i, int(j)) for i in range(len(b)) for j in np.flatnonzero(np.bitwise_count(b[i] ^ b) <= distance) if j > i]


def test_links_of_dense_and_sparse_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST", 50)
    bits = [random.getrandbits(64) for _ in range(300)]
    bits += [bits[0] ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 6))) for _ in range(500)]
    bits += [x ^ 1 << 63 ^ 7 for x in bits[1:60]] + [0, 7]
    bits = list(dict.fromkeys(bits))
    table = spark.createDataFrame([(i, simhash._signed(b)) for i, b in enumerate(bits)], "node long, bits long")
    links = [(r.a, r.b) for r in simhash.close_links(table).collect()]
    assert len(links) < 40 * len(bits)
    assert roots(range(len(bits)), links) == roots(range(len(bits)), brute_links(bits))


def test_thresholds_never_lose_a_pair():
    sample = np.random.default_rng(1).integers(0, 2**64, 2000, dtype=np.uint64)
    for rows in (10, 10**6, 10**9, 10**11):
        for parts in (1, 2, 3, 4):
            masks = simhash.bit_partitions(sample, parts)
            assert sum(masks) == 2**64 - 1
            assert sum(t + 1 for t in simhash.thresholds(sample, masks, rows, 3)[1]) == 4


def test_documents_get_components(spark):
    texts = [None, "", "\t", "one", "ONE", "a b", *(" ".join(random.choices(VOCAB, k=random.randint(3, 300))) for _ in range(60))]
    texts += [t + " more" for t in texts[-20:]] + texts[-5:]
    docs = spark.createDataFrame([(i + 5, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, bits int")
    out = {r.doc_id - 5: r for r in simhash.near_duplicates(docs).collect()}
    bits = [simhash.fingerprint(t) for t in texts]
    wanted = roots(range(len(texts)), brute_links(bits))
    for i in range(len(texts)):
        assert (int(out[i].fingerprint, 16), len(out[i].fingerprint), out[i].component_id - 5) == (bits[i], 16, wanted[i])
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_match_brute_force(spark):
    items = [None, "", "a b", *(" ".join(random.choices(VOCAB, k=random.randint(5, 90))) for _ in range(25))]
    docs = [None, "", "x"]
    for _ in range(150):
        words = random.choices(VOCAB, k=random.randint(0, 60))
        if random.random() < 0.7:
            part = random.choice(items[3:]).upper().split()
            for _ in range(random.randint(0, len(part) // 4)):
                at = random.randrange(len(part))
                part[at:at + 1] = random.choice([[], ["new"], [part[at], "new"]])
                part = part or ["x"]
            at = random.randint(0, len(words))
            words[at:at] = part
        docs.append(random.choice([" ", "\n", "  "]).join(words))
    out = decontamination.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    found = {(r.doc_id, r.item_id): r.edits for r in out.collect()}
    wanted = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            pattern = (item or "").lower().split()
            if len(pattern) >= 5 and (edits := plain_distance(pattern, (doc or "").lower().split())) <= int(0.2 * len(pattern)):
                wanted[d, i] = edits
    assert len(wanted) > 50 and found == wanted
