"""Which texts to compare, by bands of their MinHash values.

Texts that agree in a whole band are compared in all pairs where few do.  In crowded
bands, those like the first one are linked to it.  Only pairs with one of the others
are still missing there.  All are filed again under more and longer bands, which less
similar texts seldom share, or other keys, and these pairs are compared.  The same is
done in bands that are crowded even then; after the last keys, the others are compared
with all that no links connect them to yet.  So every pair that shares a band ends up in one connected group if it is
similar.

Bands that stand only once need no comparison.  A table of bits, of fixed size, tells
them before anything is stored; once it is full, it costs speed, never results.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.tables import stored

#: Texts that may share a band and still be compared in pairs.
PAIRED = 16
#: MinHash values of a text from which the longer bands are drawn.
VALUES = 128
#: Number and length of the longer bands; they find a pair of similarity 0.8 with probabilities of about 0.99.
LONGER = [(20, 6), (80, 10)]

#: Bits of the table that marks values seen twice.
BITS = 27
#: Words of 64 bits in the parts in which the table reaches the driver.
CHUNK_WORDS = 2**15

_random = np.random.default_rng(11)
_DRAWN = [_random.permuted(np.tile(np.arange(VALUES), (bands, 1)), axis=1)[:, :length] for bands, length in LONGER]


def longer_bands(values: np.ndarray, level: int) -> np.ndarray:
    """A hash for each band of ``LONGER[level]``, from one row of ``VALUES`` MinHash values a text."""
    drawn = _DRAWN[level]
    bands = np.tile(np.arange(len(drawn), dtype=np.uint64), (len(values), 1))
    for i in range(drawn.shape[1]):
        bands = (bands * np.uint64(0x9E3779B97F4A7C15) + values[:, drawn[:, i]].astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        bands ^= bands >> np.uint64(29)
    return bands.view(np.int64)


def meet(banded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All pairs ``a, b`` that share a band with few others, and the rows of crowded bands, from distinct ``id, band`` rows.

    Of bands with the same members, one is kept; two hashes of the members tell them.
    """
    members = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    sizes = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n"), *members).where("n > 1")
    sizes = sizes.groupBy("first", "n", "members_0", "members_1").agg(F.min("band").alias("band"))
    met = stored(banded.join(sizes, "band").select("id", "band", "first", "n"), "minhash-bands")
    few = met.where(F.col("n") <= PAIRED)
    pairs = few.select("band", F.col("id").alias("a")).join(few.select("band", F.col("id").alias("b")), "band").where("a < b")
    return pairs.select("a", "b"), met.where(F.col("n") > PAIRED).drop("n")


def seen_twice(values: DataFrame) -> np.ndarray:
    """A table of bits with one for every value that stands twice, from ``value, n`` rows; see ``marked``."""
    often = values.groupBy("value").agg(F.sum("n").alias("n")).where("n > 1")
    bit = F.expr("shiftleft(1L, cast(value & 63 as int))")
    words = often.groupBy(F.shiftright(F.col("value").bitwiseAND(2**BITS - 1), 6).alias("word")).agg(F.bit_or(bit).alias("bits"))

    def join(part: pd.DataFrame) -> pd.DataFrame:
        chunk = np.zeros(CHUNK_WORDS, np.int64)
        chunk[part["word"] % CHUNK_WORDS] = part["bits"]
        return pd.DataFrame({"chunk": [int(part["word"].iloc[0]) // CHUNK_WORDS], "bits": [chunk.tobytes()]})

    table = np.zeros((2**BITS // 64 // CHUNK_WORDS, CHUNK_WORDS), np.int64)
    chunks = words.groupBy(F.expr(f"word div {CHUNK_WORDS}")).applyInPandas(join, "chunk long, bits binary")
    for row in chunks.collect():  # one row for each part of the table
        table[row["chunk"]] = np.frombuffer(row["bits"], np.int64)
    return table.ravel().view(np.uint64)


def marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the table has a bit for each of the unsigned values."""
    slots = values & np.uint64(2**BITS - 1)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _tie(crowded: DataFrame, verified: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Links to the first member of each crowded band, and the band rows with ``tied``, whether that joins them."""
    near = verified(crowded.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    tied = near.select(F.col("a").alias("first"), F.col("b").alias("id"), F.lit(True).alias("tied"))
    rows = crowded.join(tied, ["first", "id"], "left").select("band", "first", "id", F.coalesce("tied", F.col("id") == F.col("first")).alias("tied"))
    return near, stored(rows, "minhash-bands")


def linked(pairs: DataFrame, crowded: DataFrame, file_again: Callable[[DataFrame, int], DataFrame],
           verified: Callable[[DataFrame], DataFrame], levels: int = len(LONGER)) -> DataFrame:
    """Verified links that connect all similar texts among what ``meet`` returned.

    ``file_again`` takes ``crowd, id`` rows and a level below ``levels``, and returns ``id, band``
    rows of longer bands, or of other keys that connect similar texts.  Texts that shared a crowded
    band share a ``crowd``, and may have several.  ``verified`` returns the similar ones of ``a, b`` pairs, stored.
    """
    if crowded.isEmpty():
        return verified(pairs.distinct())
    links, members = _tie(crowded, verified)
    loose = stored(members.where("not tied").select("id").distinct(), "minhash-loose")
    level = 0
    while level < levels and not loose.isEmpty():
        # Only bands that hold a loose member can have a missing pair.
        near_loose = members.join(members.where("not tied").select("band").distinct(), "band", "left_semi")
        more, crowded = meet(file_again(near_loose.select(F.col("first").alias("crowd"), "id").distinct(), level))
        one = more.join(loose.select(F.col("id").alias("a")), "a", "left_semi").select("a", "b")
        other = more.join(loose.select(F.col("id").alias("b")), "b", "left_semi").select("a", "b")
        pairs = pairs.union(one).union(other)
        near, members = _tie(crowded, verified)
        links, level = links.union(near), level + 1
        loose = stored(members.where("not tied").select("id").distinct(), "minhash-loose")
    links = links.union(verified(pairs.distinct())).distinct()
    if loose.isEmpty():
        return links
    groups = components(links.select("a", "b")).withColumnRenamed("node", "id")
    grouped = stored(members.join(groups, "id", "left").select("band", "id", "tied", F.coalesce("root", "id").alias("root")), "minhash-groups")
    apart = grouped.where("not tied").select("band", F.col("id").alias("other"), F.col("root").alias("other_root"))
    rest = apart.join(grouped, (apart["band"] == grouped["band"]) & (F.col("root") != F.col("other_root")))
    return links.union(verified(rest.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()))
