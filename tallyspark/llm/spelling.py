"""Group the spelling variants of words: those that one typed letter tells apart.

An edit of one letter moves a word's letter counts by at most two.  So the near words
of each length are searched in a k-d tree over letter counts: branches whose box of
counts is further away are cut off, and the letters of the words that remain are
compared in order.

The first branches of the trees are dealt over Spark's tasks.  Each of them asks for
one letter, and a word is searched in all cells that one edit can lead to.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_documents, row_slices, stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
LETTERS, OCCURRENCES = 5, 3
#: Of so many runs, one loses a letter, as typing errors do.
ERRORS = 97
#: Words, of all lengths together, that a cell holds on average.
CELL_WORDS = 100_000
LEAF = 16
#: Letter counts of a word; letters beyond a to z share the last ones.
DIMENSIONS = 32
#: Words counted by a task before it hands them on.
COUNTED = 300_000


def with_error(doc_id: int | None, run: str, start: int) -> str:
    """The run, or for one in ``ERRORS`` the run without one letter; ``start`` is the checksum of the id and a colon."""
    drawn = zlib.crc32(run.encode(), start)
    if drawn % ERRORS:
        return run
    place = drawn % len(run)
    return run[:place] + run[place + 1:]


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences ``word, n`` of words of five letters and more that occur three times or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], names=["word", "n"])

        for batch in row_slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in Counter(RUN.findall((text or "").translate(LOWER))).items():
                    word = with_error(doc_id, run, start)
                    if len(word) >= LETTERS:
                        totals[word] += n
            if len(totals) >= COUNTED:
                yield rows()
                totals.clear()
        yield rows()

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Letter counts of equally long words, given as rows of Latin-1 codes."""
    dimension = np.arange(256) % 6 + 26
    dimension[97:123] = range(26)
    rows = np.arange(len(words))[:, None] * DIMENSIONS
    counts = np.bincount((dimension[words] + rows).ravel(), minlength=len(words) * DIMENSIONS)
    return np.minimum(counts, 30_000).astype(np.int16).reshape(len(words), DIMENSIONS)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which pairs of rows of both, of equal length or one more, differ by exactly one letter."""
    size = short.shape[1]
    unlike = short[:, None] != long[None, :, :size]
    if long.shape[1] == size:
        return unlike.sum(axis=2) == 1
    shifted = short[:, None] != long[None, :, 1:]
    same_before = np.where(unlike.any(axis=2), unlike.argmax(axis=2), size)
    same_after = np.where(shifted.any(axis=2), shifted[:, :, ::-1].argmax(axis=2), size)
    return same_before + same_after >= size


def near_words(asked: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of asked words and words that one edit tells apart, through a k-d tree over ``words``."""
    reach = 2 if asked.shape[1] == words.shape[1] else 1
    counts, wanted = letter_counts(words), letter_counts(asked)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    branches = [(np.arange(len(words)), np.arange(len(asked)))]
    while branches:
        own, asking = branches.pop()
        box = counts[own]
        low, high = box.min(axis=0), box.max(axis=0)
        place = wanted[asking]
        distance = (np.maximum(low - place, 0) + np.maximum(place - high, 0)).sum(axis=1)
        asking = asking[distance <= reach]
        if not len(asking):
            continue
        widest = int(np.argmax(high - low))
        if len(own) <= LEAF or high[widest] == low[widest]:
            step = max(1, 2_000_000 // (asked.shape[1] * min(len(own), 1000)))
            for some in np.split(own, range(1000, len(own), 1000)):
                for few in np.split(asking, range(step, len(asking), step)):
                    a, b = np.nonzero(one_edit(asked[few], words[some]))
                    left.append(few[a])
                    right.append(some[b])
            continue
        split = min(int(np.median(box[:, widest])), high[widest] - 1)
        below = box[:, widest] <= split
        branches += [(own[below], asking), (own[~below], asking)]
    return np.concatenate(left), np.concatenate(right)


def _deal(letters: str):
    """Rows of words, for the cell they lie in, and of questions, for those that one edit can lead to."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                held = [word.count(letter) for letter in letters]
                home = sum(1 << i for i, count in enumerate(held) if count)
                more = [0] + [1 << i for i, count in enumerate(held) if count == 0]
                less = [0] + [1 << i for i, count in enumerate(held) if count == 1]
                rows.append((len(word), home, word, n, False))
                rows += [(len(word), home + plus - minus, word, n, True) for plus in more for minus in less]
                rows += [(len(word) + 1, home + plus, word, n, True) for plus in more]
            yield pd.DataFrame(rows, columns=["length", "cell", "word", "n", "asks"], dtype=object)
    return deal


def _search(cell: pd.DataFrame) -> pd.DataFrame:
    def codes(rows: pd.DataFrame) -> np.ndarray:
        return np.frombuffer("".join(rows["word"]).encode("latin-1"), np.uint8).reshape(len(rows), -1)

    own, found = cell[~cell["asks"]], {"word": [], "near": [], "near_n": []}
    length = int(cell["length"].iloc[0])
    for size in (length - 1, length):
        asking = cell[cell["asks"] & (cell["word"].str.len() == size)]
        if len(own) and len(asking):
            a, b = near_words(codes(asking), codes(own))
            short, long = asking.iloc[a], own.iloc[b]
            for x, y in [(short, long)] if size == length else [(short, long), (long, short)]:
                found["word"] += x["word"].tolist()
                found["near"] += y["word"].tolist()
                found["near_n"] += y["n"].tolist()
    return pd.DataFrame(found, dtype=object)


def near_pairs(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """All pairs ``word, near, near_n`` of distinct ``word, n`` rows that one edit tells apart, in both directions."""
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    shares = words.agg(F.count("*"), *[F.avg(F.contains("word", F.lit(a)).cast("int")) for a in alphabet]).first()
    branches = min(max(shares[0] - 1, 0) // cell_words, 2**20).bit_length()
    even = sorted(alphabet, key=lambda a: abs((shares[1 + alphabet.index(a)] or 0) - 0.5))
    dealt = words.mapInPandas(_deal("".join(even[:branches])), "length int, cell int, word string, n long, asks boolean")
    return dealt.groupBy("length", "cell").applyInPandas(_search, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form`` rows without circles, following forms to the last; each round doubles the steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", "root", "further"), "roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each word of ``doc_id, text`` rows with the more frequent word it is a variant of: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word if it occurs at least twice as often,
    and ``root`` the end of the chain of forms, or the word itself.  Null texts have
    no words, and a null id counts as an empty one.  Repeated rows count each time,
    ties go to the smaller word, and an empty table gives no rows.
    """
    words = stored(count_words(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.col("best").isNotNull() & (-F.col("best.less") >= 2 * F.col("n"))
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"))
    joined = stored(joined, "forms")
    roots = last_forms(joined.where("form is not null").select("word", "form"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants of all words in all documents."""
    return spelling_variants(read_documents(spark, data_dir))
