"""SimHash near-duplicates against a comparison of all pairs of fingerprints."""

import random

import xxhash
from pyspark.sql import functions as F

from orderstar.llm.components import components
from orderstar.llm.simhash import link_fingerprints, near_duplicates


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(1, 0)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == smallest_reachable({n for l in real for n in l}, real)


def test_links_equal_all_pairs_also_in_crowded_segments(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(250):  # neighbours at one to six bits
        p = rng.choice(sorted(prints))
        for _ in range(rng.randrange(1, 7)):
            p ^= 1 << rng.randrange(64)
        prints.add(p)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    pairs = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    want = smallest_reachable({n for l in pairs for n in l}, pairs)
    df = spark.createDataFrame([(p,) for p in signed], "bits long")
    for block_rows in (4096, 7):
        assert {r.node: r.component for r in link_fingerprints(df, block_rows).collect()} == want


def test_documents_with_odd_rows(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randrange(1, 9)))
    long = " ".join(word() for _ in range(3000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, long), (7, long + " end"), (8, long.upper()),
            (8, long), (9, "a b\x0bc d"), (None, "one"), (10, "Two words")]
    rows += [(20 + i, " ".join(word() for _ in range(30))) for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("x"))
    got = near_duplicates(df).collect()
    prints = {t: plain_fingerprint(t) for _, t in rows}
    pairs = [(a, b) for a in set(prints.values()) for b in set(prints.values()) if a < b and (a ^ b).bit_count() <= 3]
    cls = smallest_reachable(set(prints.values()), pairs)
    want = [(i, f"{prints[t]:016x}", min(j for j, u in rows if j is not None and cls[prints[u]] == cls[prints[t]])) for i, t in rows]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.fingerprint, r.component_id)) for r in got)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
