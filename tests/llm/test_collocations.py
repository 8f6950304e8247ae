"""Collocations against brute force.  All texts here are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import collocations
from tallyspark.llm.tries import Trie

SCHEMA = "lang string, text string, phrase int, n int"


def brute(rows, frequent, first):
    found, result = {}, []
    for lang, text, *_ in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts.update(tuple(words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    for lang, counts in found.items():
        phrases = {p: n for p, n in counts.items() if len(p) > 1 and n >= frequent}
        inside = {p[i:j] for p, n in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * n >= 80 * counts[p[i:j]]}
        ranked = []
        for phrase, a in phrases.items():
            if phrase not in inside:
                cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
                left, right = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
                ranked.append((-(2_000_000 * a // (left + right)), -a, " ".join(phrase).encode(), left, right))
        total = sum(n for p, n in counts.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:first], 1)]
    return sorted(result)


def texts(seed=1, count=300):
    draw = random.Random(seed)
    words = ["a", "New", "York", "ñandú", "the", "of", "ſ", "x" * 300, "a b", "\x1f", "İ", *map(str, range(30))]
    ends = [" ", "  ", "\t", ". ", ",", "\n", " ; ", "\r\n"]
    rows = []
    for i in range(count):
        text = "".join(draw.choice(["new york city hall", draw.choice(words), draw.choice(words)]) + draw.choices(ends, [9, 2, 1, 1, 1, 1, 1, 1])[0] for _ in range(40))
        rows.append((draw.choice(["en", "e", "en\n", None, "und"]), text, 1, 2))
    return rows + [("en", None, None, None), ("fr", "", 0, 0), (None, "\n", 0, 0), rows[0], rows[0]]


@pytest.mark.parametrize("limit", [6_000_000, 150, 3])
def test_same_as_brute_force_also_with_cut_tries(spark, monkeypatch, limit):
    monkeypatch.setattr(collocations.trie_of, "__defaults__", (limit,))
    monkeypatch.setattr(collocations, "SLICE_BYTES", 5000)
    rows = texts()
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA), first=40, frequent=5)
    assert sorted(map(tuple, got.collect())) == brute(rows, 5, 40)


def test_rare_phrases_are_not_spelled_out(spark, monkeypatch):
    counted, count = [], collocations.count_phrases

    def record(docs, lengths, *known):
        counted.append((lengths, count(docs, lengths, *known)))
        return counted[-1][1]

    monkeypatch.setattr(collocations, "count_phrases", record)
    draw = random.Random(2)
    words = [f"word{i}" for i in range(200)]
    rows = [("en", "new york city " + " ".join(draw.choices(words, k=50)), 1, 2) for _ in range(400)]
    collocations.frequent_phrases(spark.createDataFrame(rows, SCHEMA))
    phrases = [row for lengths, found in counted if lengths != [1] for row in found.collect()]
    assert {"new york", "york city", "new york city"} <= {row["phrase"] for row in phrases}
    assert sum(row["n"] < 30 for row in phrases) < 20


def test_given_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    got = collocations.collocation_report(spark, f"{data_root}/odd")
    assert sorted(map(tuple, got.collect())) == brute(docs.select("lang", "text").collect(), 30, 2000)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie_finds_its_keys_only():
    draw = random.Random(3)
    keys = sorted({bytes(draw.choices(range(97, 123), k=draw.randint(1, 6))) + b" " for _ in range(3000)})
    asked = [bytes(draw.choices(range(97, 123), k=draw.randint(1, 3))) + b" " for _ in range(3000)] + keys
    text = np.frombuffer(b"".join(asked), np.uint8)
    places = np.cumsum([0, *map(len, asked[:-1])])
    assert Trie(keys).found(text, places, 0).tolist() == [a in set(keys) for a in asked]
    assert not Trie([]).found(text, places, Trie([]).root(b"en")).any()
