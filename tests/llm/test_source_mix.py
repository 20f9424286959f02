"""The source mix against targets worked out step by step on small rows."""

import random

from orderstar.llm.source_mix import in_order, mix


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > 2 * sizes[s] + 1e-9}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2.0 * sizes[s] for s in over)
        open_ -= over
    return target


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(df).collect()
    assert len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    words = lambda t: len((t or "").encode().split())
    sizes = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + words(t)
    target = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, words(t)) for i, t, _ in rows)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - target[s]) < 1e-6 * max(1, target[s])
        assert 0 <= r.taken <= 2 * r.size
        assert len(r.begins) <= 2 and bool(r.begins) >= (r.taken > r.size)
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    return sorted(map(str, got))


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(0, 60), "big" if i % 3 else rng.choice(["a", "é", "Z", None])) for i in range(900)]
    rows += [(1000, "x y " * 9000, "long"), (1001, None, "empty"), (1002, "one", "tiny"), (None, "a b", None), (4, "w", "big")]
    assert check(spark, rows) == check(spark, rows[::-1])


def test_a_large_source_beside_many_small_ones_is_taken_in_part(spark):
    rows = [(i, "w " * (i % 40), "a" if i % 5 < 2 else f"b{i % 15}") for i in range(2000)]
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    assert plain_targets(sizes)["a"] < 0.9 * sizes["a"]
    check(spark, rows)


def test_mix_of_nothing(spark):
    assert check(spark, []) == []
    check(spark, [(1, "", "a"), (2, None, None)])
    check(spark, [(1, "only one source here", "a")])
    check(spark, [(1, "", "a")] * 4 + [(2, "one two", "a")] * 3)  # repeated rows are separate documents


def test_every_stretch_of_the_mix_holds_the_sources_near_their_shares(spark):
    rows = [(i, "w " * (5 + i % 23), ("a", "b", "c", "c")[i % 4]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    parts = in_order(docs).orderBy("slot", "place").collect()
    by_slot = {}
    for r in parts:
        by_slot.setdefault(r.slot, (r.source, []))[1].append(r)
    assert all({r.source for r in found} == {source} for source, found in by_slot.values())
    order = [by_slot[slot][0] for slot in sorted(by_slot)]
    for source in "abc":
        share = order.count(source) / len(order)
        for length in (20, 60):
            found = [order[i : i + length].count(source) for i in range(len(order) - length)]
            assert max(abs(n - share * length) for n in found) < 3.5
    taken = {r.doc_id: r.taken for r in mix(docs).collect()}
    words = dict.fromkeys(taken, 0)
    for r in parts:
        words[r.doc_id] += r.to_word - r.from_word
    assert words == taken
    # Within a slot, a document's words follow those of the one before.
    for _, found in by_slot.values():
        assert all(b.place == a.place + a.to_word - a.from_word for a, b in zip(found, found[1:]))
