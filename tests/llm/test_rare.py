"""Keys of rare items, on sets made up for the test."""

import random

from tallyspark.llm.rare import rare_keys


def test_similar_sets_share_a_key(spark):
    rng = random.Random(3)
    sets = {}
    for i in range(400):
        if i % 4:  # a copy with some items changed
            base = rng.choice(list(sets.values()))
            items = {x for x in base if rng.random() > 0.08} | {rng.randrange(-2**62, 2**62) for _ in range(rng.randrange(len(base) // 8 + 2))}
        else:
            items = {rng.randrange(-2**62, 2**62) for _ in range(rng.choice([1, 5, 13, 40, 300]))} | set(range(rng.randrange(12)))
        sets[i] = items or {0}
    rows = [(i, [*items, *list(items)[:2]]) for i, items in sets.items()] + [(999, [])]
    keys = {}
    for r in rare_keys(spark.createDataFrame(rows, "id long, items array<long>"), 0.8).collect():
        keys.setdefault(r.id, set()).add(r.band)
    similar = [(a, b) for a in sets for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert len(similar) > 100 and 999 not in keys
    assert all(keys[a] & keys[b] for a, b in similar)


def test_sets_with_only_a_phrase_in_common_share_no_key(spark):
    rows = [(i, [*range(10), *(1000 * i + k for k in range(4, 8))]) for i in range(1, 200)]
    keys = rare_keys(spark.createDataFrame(rows, "id long, items array<long>"), 0.8).collect()
    assert len({r.band for r in keys}) == len(keys)
