"""MinHash fingerprints of texts, and the near-duplicates that they find.

A text's shingles are its runs of five lower-cased words.  Each of many
universal hash functions puts them in another order; the fingerprint keeps the
first of every order.  The share of equal entries of two fingerprints estimates
the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.bands import linked, longer_bands, meet
from tallyspark.llm.tables import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Hash functions; each adds 16 bits, written as four hexadecimal digits.
PERMUTATIONS = 128
DIGITS = 4
#: 20 bands of 6 entries find a pair of similarity 0.8 with probability 0.998.
BANDS, BAND = 20, 6

_random = np.random.default_rng(2024)
_FACTORS = _random.integers(0, 2**31, (PERMUTATIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, (PERMUTATIONS, 1), np.uint32)


def shingle_hashes(text: str | None) -> np.ndarray:
    """The distinct 32-bit shingle hashes of a text; a text of one to four words is one shingle."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint32)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    span = min(SHINGLE_WORDS, len(hashes))
    mixed = np.zeros(len(hashes) - span + 1, np.uint64)
    for i in range(span):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(mixed) + i]
    hashes = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
    return np.unique(hashes.astype(np.uint32))


def signature(text: str | None) -> np.ndarray:
    """The smallest value of the shingles under each hash function, cut to 16 bits; all ones without words."""
    shingles, lowest = shingle_hashes(text), np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), 1024):
        values = _FACTORS * shingles[start:start + 1024]
        values += _OFFSETS
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return (lowest & np.uint32(0xFFFF)).astype(">u2")


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprints as hexadecimal strings; null texts count as empty."""
    return pd.Series([signature(t).tobytes().hex() for t in texts], dtype=object)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal entries of two fingerprints, 0 to 1."""
    def entries(x: pd.Series) -> np.ndarray:
        return np.frombuffer("".join(x).encode(), f"S{DIGITS}").reshape(len(x), PERMUTATIONS)
    return pd.Series((entries(a) == entries(b)).mean(axis=1) if len(a) else [], dtype=float)


@F.pandas_udf(T.DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """Exact Jaccard similarity of the shingle sets of two texts; 1 if both have none."""
    def compare(x: np.ndarray, y: np.ndarray) -> float:
        both = len(np.intersect1d(x, y, assume_unique=True))
        return both / max(len(x) + len(y) - both, 1) if len(x) or len(y) else 1.0
    return pd.Series([compare(shingle_hashes(x), shingle_hashes(y)) for x, y in zip(a, b)], dtype=float)


def _bands(signature: Column) -> Column:
    width = DIGITS * BAND
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(i, F.substring(signature, i * width + 1, F.lit(width))))


def similar_texts(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a, b, similarity`` between texts of ``text_id, text`` rows that are near-duplicates.

    Fingerprints that agree in a whole band are joined, and the similarity of
    each pair is verified on the shingles themselves.  Texts with equal
    fingerprints count once: the one with the smallest id stands for them, and
    the others are linked to it alone.  Where many texts share a band, some are
    linked through others instead of directly; see ``bands``.
    """
    def verified(pairs: DataFrame) -> DataFrame:
        left, right = (texts.select(F.col("text_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        both = pairs.join(left, "a").join(right, "b").select("a", "b", jaccard("text_a", "text_b").alias("similarity"))
        return stored(both.where(F.col("similarity") >= similarity), "minhash-links")

    marked = stored(texts.select("text_id", fingerprint("text").alias("fingerprint")), "minhash")
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("text_id").alias("id")), "minhash-firsts")
    copies = marked.join(firsts, "fingerprint").where("text_id != id").select(F.col("id").alias("a"), F.col("text_id").alias("b"))

    def file_again(ids: DataFrame, level: int) -> DataFrame:
        @F.pandas_udf(T.ArrayType(T.LongType()))
        def file(prints: pd.Series) -> pd.Series:
            values = np.frombuffer(bytes.fromhex("".join(prints)), ">u2").reshape(len(prints), PERMUTATIONS)
            return pd.Series(list(longer_bands(values, level)), dtype=object)
        return firsts.join(ids, "id", "left_semi").select("id", F.explode(file("fingerprint")).alias("band"))

    pairs, crowded = meet(firsts.select("id", F.explode(_bands(F.col("fingerprint"))).alias("band")))
    return verified(copies).union(linked(pairs, crowded, file_again, verified)).distinct()
