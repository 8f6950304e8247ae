"""Spelling variants against brute force.  All texts here are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest

from tallyspark.llm import spelling

SCHEMA = "doc_id long, text string, word int, n int"


def edit(a: str, b: str) -> bool:
    """Whether one letter tells both words apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if drawn % 97 == 0:
                run = run[:drawn % len(run)] + run[drawn % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if edit(w, x)] for w in words}
    best = {w: min(x, key=lambda y: (-words[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if words[x] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted(((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()), key=str)


def texts():
    draw = random.Random(5)
    stems = ["".join(draw.choices("abeéÀtſ×ß", k=draw.randint(5, 7))) for _ in range(60)] + ["harbour", "Harbor", "y" * 400]
    rows = []
    for i in range(400):
        words = []
        for _ in range(30):
            word = stems[min(int(draw.expovariate(0.1)), len(stems) - 1)]
            place = draw.randrange(len(word))
            words.append(draw.choice([word, word, word, word[:place] + word[place + 1:], word[:place] + draw.choice("abT") + word[place:]]))
        rows.append((draw.choice([i, i, None, -i]), draw.choice([" ", "1", "-"]).join(words), 1, 1))
    return rows + [(1, None, None, None), (2, "", 1, 1), (3, "harbour " * 50_000, 1, 1), rows[0], rows[0]]


@pytest.mark.parametrize("cell_words", [100_000, 20])
def test_same_as_brute_force_in_one_cell_and_in_many(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling.near_pairs, "__defaults__", (cell_words,))
    rows = texts()
    got = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows)


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
