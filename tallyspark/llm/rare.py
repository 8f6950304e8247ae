"""Keys that any two similar sets share, made of their rarest items.

Texts that have a common phrase and little else in common agree in many MinHash
values, so bands can't keep them apart.  Their rare items can.  Two sets of sizes n
and m with a Jaccard similarity of s share at least s / (1 + s) * (n + m) items.  If
items are sorted alike in all sets, one of those shared is among the first of each,
up to as many as the set may lack, and one more.  With the rarest items first, few
other sets have the same ones there.  No similar pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import row_slices, stored

#: Growth of the classes into which set sizes fall; sets up to 20 items have classes of their own.
GROWTH = 1.05
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _size_classes() -> np.ndarray:
    """The smallest size of each class."""
    lowest = [1]
    while lowest[-1] < 2**31:
        lowest.append(max(lowest[-1] + 1, int(lowest[-1] * GROWTH)))
    return np.array(lowest)


LOWEST = _size_classes()


def prefixes(size: int, similarity: float) -> list[tuple[int, int]]:
    """For each class of sets that may be similar to one of ``size`` items: a number for
    both classes together, and how many of the first items to file."""
    own = int(np.searchsorted(LOWEST, size, "right")) - 1
    smallest, largest = math.ceil(similarity * size - 1e-9), math.floor(size / similarity + 1e-9)
    found = []
    for other in range(int(np.searchsorted(LOWEST, smallest, "right")) - 1, int(np.searchsorted(LOWEST, largest, "right"))):
        partner = max(int(LOWEST[other]), smallest)
        shared = math.ceil(similarity / (1 + similarity) * (size + partner) - 1e-9)
        if shared <= size:
            found.append((min(own, other) * len(LOWEST) + max(own, other), size - shared + 1))
    return found


def rare_keys(sets: DataFrame, similarity: float) -> DataFrame:
    """``id, band`` rows, from ``id, items`` rows with lists of longs: any two sets at
    least as similar share a ``band``.  Empty lists have no row."""
    single = sets.select("id", F.explode(F.array_distinct("items")).alias("item"))
    counted = single.join(single.groupBy("item").agg(F.count("*").alias("n")), "item")
    by_rarity = counted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items")).select("id", "items.item")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, list[tuple[int, int]]] = {}
        for batch in row_slices(batches):
            ids, bands = [], []
            for name, items in zip(batch.column(0).to_pylist(), batch.column(1)):
                items = items.values.to_numpy().view(np.uint64)
                if len(items) not in known:
                    known[len(items)] = prefixes(len(items), similarity)
                filed = [(items[:first] * _MIX + np.uint64(classes)) * _MIX for classes, first in known[len(items)]]
                bands += filed
                ids.append(np.full(sum(map(len, filed)), name))
            if ids:
                band = np.concatenate(bands)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids), pa.int64()), pa.array((band ^ band >> np.uint64(29)).view(np.int64))], names=["id", "band"])

    return by_rarity.mapInArrow(file, "id long, band long")


def differences(crowds: DataFrame, sets: DataFrame) -> DataFrame:
    """How each set differs from what more than half of its crowd have: ``crowd, id, size, mean, items``.

    ``crowds`` has ``crowd, id`` rows, and ``sets`` has ``id, items``.  The returned
    items are those added or lacking, the rarest of these in the crowd first; ``mean``
    is the mean size of the crowd's sets.
    """
    single = crowds.join(sets, "id").select("crowd", "id", F.explode(F.array_distinct("items")).alias("item"))
    counts = stored(single.groupBy("crowd", "item").agg(F.count("*").alias("n")), "crowd-items")
    sizes = crowds.groupBy("crowd").agg(F.count("*").alias("members"))
    totals = counts.groupBy("crowd").agg(F.sum("n").alias("total")).join(sizes, "crowd")
    usual = counts.join(totals, "crowd").groupBy("crowd", "members", "total").agg(
        F.collect_list(F.when(F.col("n") * 2 > F.col("members"), F.struct((F.col("members") - F.col("n")).alias("n"), "item"))).alias("usual"))
    own = single.join(counts, ["crowd", "item"]).groupBy("crowd", "id").agg(F.collect_list(F.struct("n", "item")).alias("own"))
    added = F.filter("own", lambda x: x["n"] * 2 <= F.col("members"))
    had = F.transform("own", lambda x: F.struct((F.col("members") - x["n"]).alias("n"), x["item"].alias("item")))
    return own.join(usual, "crowd").select("crowd", "id", F.size("own").alias("size"), (F.col("total") / F.col("members")).alias("mean"),
                                           F.sort_array(F.concat(added, F.array_except("usual", had)))["item"].alias("items"))


def difference_keys(crowds: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``id, band`` rows that connect all similar sets of each crowd, from the rows that ``differences`` takes.

    With d items of difference and n of its own, a set has the excess d / 2 - r * n,
    where r is (1 - s) / (1 + s) / 2.  Two sets are similar if their differences share
    at least as many items as their excesses sum up to.  If that is 0 or less, both are
    similar to the set of least excess too, and share a ``band`` with it.  All others
    share one of the first items of their differences, and a ``band`` for it.
    """
    ratio = (1 - similarity) / (1 + similarity) / 2

    def keys(crowd: int, size: int, mean: float, items: np.ndarray) -> tuple[float, np.ndarray]:
        """The excess and the keys of one set; partners are told apart by classes of their excess."""
        excess, width = len(items) / 2 - ratio * size, max(1, mean // 32)
        hashes = (items * _MIX ^ np.uint64(crowd % 2**64)) * _MIX
        hashes ^= hashes >> np.uint64(29)
        own, partner = math.floor(excess / width), ratio * size / similarity
        least, most = max(-partner, excess - 2 * partner), excess + 2 * ratio * size
        found = [np.zeros(0, np.uint64)]
        for other in range(math.floor(least / width - 1e-9), math.floor(most / width + 1e-9) + 1):
            shared = max(1, math.ceil(excess + other * width - 1e-9))
            classes = np.uint64((min(own, other) * 2**32 + max(own, other)) % 2**64)
            found.append((hashes[:max(len(hashes) - shared + 1, 0)] + classes) * _MIX)
        band = np.concatenate(found)
        return excess, (band ^ band >> np.uint64(29)).view(np.int64)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            rows = zip(*(batch.column(name).to_pylist() for name in ("crowd", "size", "mean")), batch.column("items"))
            filed = [keys(crowd, size, mean, items.values.to_numpy().view(np.uint64)) for crowd, size, mean, items in rows]
            if filed:
                offsets = pa.array(np.cumsum([0, *(len(bands) for _, bands in filed)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([bands for _, bands in filed])))
                yield pa.RecordBatch.from_arrays([batch.column("crowd"), batch.column("id"), pa.array([excess for excess, _ in filed]), lists],
                                                 names=["crowd", "id", "excess", "bands"])

    filed = stored(differences(crowds, sets).mapInArrow(file, "crowd long, id long, excess double, bands array<long>"), "crowd-keys")
    least = filed.groupBy("crowd").agg(F.min(F.struct("excess", "id")).alias("least"))
    near = filed.join(least, "crowd").where((F.col("excess") + F.col("least.excess") <= 1e-9) & (F.col("id") != F.col("least.id")))
    ties = near.select(F.explode(F.array("id", "least.id")).alias("id"), F.xxhash64("crowd", "id").alias("band"))
    return filed.select("id", F.explode("bands").alias("band")).union(ties)
