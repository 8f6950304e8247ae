"""Find paragraphs and passages that documents share, word for word or nearly.

Every line of a text is a paragraph.  Passages inside longer lines, or wrapped
otherwise, are found as well: texts are also cut where the words themselves say
so, before each word whose hash is the lowest for eight words either way.  A
passage is thus cut alike wherever it stands.  Equal paragraphs are copies, and
so are equal passages.  Other paragraphs are compared among themselves if their
MinHash signatures agree in a band, and so are passages; the Jaccard similarity
of their five-word shingles is then verified.  Links are joined to groups, and
every group keeps its first member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.bands import linked, marked, meet, seen_twice
from tallyspark.llm.rare import difference_keys, rare_keys
from tallyspark.llm.components import components
from tallyspark.llm.tables import read_documents, row_slices, stored

#: Words on either side that a cut's hash must undercut; passages have more than this many words, and shorter lines only equal ones.
REACH = 8
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Four bands of two find a pair of similarity 0.8 with probability 0.983.
BANDS, BAND = 4, 2
#: How often crowded passages are filed again: by their rarest shingles, then by how they differ from their crowd.
LEVELS = 3
#: Kinds of units; only those of one kind are compared.
PASSAGE, LINE = 0, 1

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**63, (BANDS * BAND, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(2**64 - 1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def word_hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words, by first word."""
    shingles = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = shingles * _BASE + hashes[i:i + len(shingles)]
    return _mix(shingles)


def cut_passages(hashes: np.ndarray) -> np.ndarray:
    """First words of the passages, with the end."""
    count = len(hashes)
    if count <= REACH:
        return np.array([0, count])
    padded = np.full(count + 2 * REACH, _TOP)
    padded[REACH:REACH + count] = hashes
    around = np.lib.stride_tricks.sliding_window_view(padded, 2 * REACH + 1)
    before = np.minimum.reduce([around[:, i] for i in range(REACH)])
    after = np.minimum.reduce([around[:, i] for i in range(REACH + 1, 2 * REACH + 1)])
    inner = np.flatnonzero((hashes < before) & (hashes <= after))
    return np.unique(np.concatenate([[0], inner[inner > REACH], [count]]))


def cut_lines(data: bytes) -> np.ndarray:
    """First words of the lines that have any, with the end."""
    return np.unique(np.cumsum([0, *(len(line.split()) for line in data.splitlines())]))


def unit_keys(hashes: np.ndarray, bounds: np.ndarray, kind: int) -> np.ndarray:
    """A key for the words of each unit between two bounds, other keys for each ``kind``."""
    places = np.arange(len(hashes), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
    return _mix(np.add.reduceat(_mix(hashes + places * _BASE), bounds[:-1]) + np.uint64(kind))


def unit_bands(bounds: np.ndarray, shingles: np.ndarray, products: np.ndarray, kind: int) -> np.ndarray:
    """A hash for each band of each unit's MinHash signature; shingles across a bound don't count.

    ``products`` are the shingles under each hash function.
    """
    first = np.arange(len(shingles))
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(shingles)]
    values = np.where(first + SHINGLE_WORDS <= ends, products, _TOP)
    starts = np.minimum(bounds[:-1], len(shingles) - 1)
    lowest = np.minimum.reduceat(values, starts, axis=1).reshape(BANDS, BAND, -1)
    bands = np.arange(kind * BANDS, (kind + 1) * BANDS, dtype=np.uint64)[:, None] * np.ones(lowest.shape[2], np.uint64)
    for i in range(BAND):
        bands = _mix(bands * _BASE + lowest[:, i])
    return bands.T


class Units:
    """The lines and passages of a text: first word, number of words, key and bands of each, and all shingles.

    Lines of eight words and less are not ``long`` and have no bands.
    """

    def __init__(self, text: str | None, banded: bool) -> None:
        data = (text or "").encode("utf-8", "replace").lower()
        hashes = word_hashes(data.split())
        self.shingles = shingle_hashes(hashes)
        products = FACTORS * self.shingles if banded else None
        parts = []
        for kind, bounds in enumerate((cut_passages(hashes), cut_lines(data))) if len(hashes) else ():
            size = np.diff(bounds)
            bands = np.zeros((len(size), BANDS), np.uint64)
            if banded and (size > REACH).any():
                bands = unit_bands(bounds, self.shingles, products, kind)
            use = (size > REACH) | (kind == LINE)
            parts.append([x[use] for x in (bounds[:-1], size, unit_keys(hashes, bounds, kind), bands)])
        empty = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, BANDS), np.uint64)]
        self.start, self.size, self.key, self.bands = (np.concatenate(x) for x in zip(empty, *parts))
        self.long = self.size > REACH


def unit_lists(docs: DataFrame) -> DataFrame:
    """The units of each document as lists: ``doc_id, start, words, key, bands``, with 0 for the bands of short lines."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.list_(pa.int32())), ("words", pa.list_(pa.int32())),
                        ("key", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64()))])

    def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
        offsets = np.cumsum([0, *map(len, parts)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts), kind))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 1024):
            if batch.num_rows:
                units = [Units(text, True) for text in batch.column(1).to_pylist()]
                bands = [np.where(u.long[:, None], u.bands, np.uint64(0)).ravel().view(np.int64) for u in units]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), lists([u.start for u in units], pa.int32()), lists([u.size for u in units], pa.int32()),
                     lists([u.key.view(np.int64) for u in units], pa.int64()), lists(bands, pa.int64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, start array<int>, words array<int>, key array<long>, bands array<long>")


def repeated_values(units: DataFrame) -> np.ndarray:
    """The table of bits for keys and bands that stand twice, from the rows of ``unit_lists``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 4096):
            keys, bands = (column.flatten().to_numpy() for column in batch.columns)
            values, n = np.unique(np.concatenate([keys, bands[bands != 0]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n, pa.int64())], names=["value", "n"])

    return seen_twice(units.select("key", "bands").mapInArrow(count, "value long, n long"))


def paragraphs(units: DataFrame, table: np.ndarray) -> DataFrame:
    """Units that may have a like, a row each, from the rows of ``unit_lists``: ``doc_id, start, words, key, bands``.

    ``table`` marks repeated keys and bands.  Units without any are left out, and so
    are the other bands.
    """
    repeated = units.sparkSession.sparkContext.broadcast(table)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 4096):
            start, words, key, bands = (batch.column(i).flatten() for i in range(1, 5))
            values = bands.to_numpy().view(np.uint64).reshape(-1, BANDS)
            shared = marked(repeated.value, values) & (values != 0)
            use = np.flatnonzero(shared.any(axis=1) | marked(repeated.value, key.to_numpy().view(np.uint64)))
            document = np.repeat(np.arange(batch.num_rows), batch.column(3).value_lengths().to_numpy())
            offsets = np.concatenate([[0], np.cumsum(shared[use].sum(axis=1))])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[use][shared[use]].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(document[use])), start.take(pa.array(use)), words.take(pa.array(use)),
                                              key.take(pa.array(use)), lists], names=["doc_id", "start", "words", "key", "bands"])

    return units.mapInArrow(pick, "doc_id long, start int, words int, key long, bands array<long>")


def shingles_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, shingles`` of each of the ``key`` rows; a table of bits keeps most other units from leaving their task."""
    asked = docs.sparkSession.sparkContext.broadcast(seen_twice(keys.select(F.col("key").alias("value"), F.lit(2).alias("n"))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 1024):
            found = {}
            for text in batch.column(0).to_pylist():
                units = Units(text, False)
                for i in np.flatnonzero(units.long & marked(asked.value, units.key)).tolist():
                    found[int(units.key[i].view(np.int64))] = units.shingles[units.start[i]:units.start[i] + units.size[i] - SHINGLE_WORDS + 1].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))], names=["key", "shingles"])

    shingled = docs.select("text").mapInArrow(cut, "key long, shingles array<long>")
    return shingled.join(keys, "key", "left_semi").groupBy("key").agg(F.first("shingles").alias("shingles"))


def near_links(distinct: DataFrame, shingles: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Verified links between different keys, from one ``key, bands`` row a key.

    ``shingles`` takes ``key`` rows and returns ``key, shingles``, once each.
    """
    pairs, crowded = meet(distinct.select(F.col("key").alias("id"), F.explode("bands").alias("band")))
    pairs = stored(pairs.distinct(), "paragraph-pairs")
    asked = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(crowded.select("id")).distinct()
    sets = stored(shingles(stored(asked, "paragraph-asked")), "paragraph-shingles")

    def file_again(crowds: DataFrame, level: int) -> DataFrame:
        items = sets.select(F.col("key").alias("id"), F.col("shingles").alias("items"))
        return difference_keys(crowds, items, SIMILARITY) if level else rare_keys(items.join(crowds, "id", "left_semi"), SIMILARITY)

    def verified(pairs: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("key").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
        both = pairs.join(left, "a").join(right, "b").withColumn("same", F.size(F.array_intersect("of_a", "of_b")))
        return stored(both.where(F.col("same") >= SIMILARITY * F.size(F.array_union("of_a", "of_b"))).select("a", "b"), "paragraph-links")

    return linked(pairs, crowded, file_again, verified, LEVELS)


def shared_paragraphs(docs: DataFrame) -> DataFrame:
    """Every line and passage that stands elsewhere too: ``doc_id, start, words, group_id, first_doc_id, removed``.

    ``start`` counts words from 0.  All members of a ``group_id`` but the first,
    by ``doc_id`` and place, are ``removed``.  Passages lie within lines or across
    them; where rows overlap, the shorter one decides about its words.  Lines of
    eight words and less are shared only if equal.  Documents that share nothing
    have no row; nor have null and blank texts.  Repeated rows with one id are
    copies like any others, and the first place is kept in each.
    """
    units = stored(unit_lists(docs), "paragraph-units")
    places = stored(paragraphs(units, repeated_values(units)), "paragraphs")
    by_key = places.groupBy("key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "start")).alias("first"),
                                       F.count("*").alias("copies"), F.first("bands").alias("bands"))
    by_key = stored(by_key, "paragraph-keys")
    roots = components(near_links(by_key.select("key", "bands"), partial(shingles_of, docs))).withColumnRenamed("node", "key")
    rooted = by_key.drop("bands").join(roots, "key", "left").withColumn("group_id", F.coalesce("root", "key"))
    groups = rooted.groupBy("group_id").agg(F.min("first").alias("first"), F.sum("copies").alias("copies")).where("copies > 1")
    shared = stored(rooted.select("key", "group_id").join(groups, "group_id"), "paragraph-groups")
    kept = (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))) & (F.col("start") == F.col("first.start"))
    return places.drop("bands").join(shared, "key").select(
        "doc_id", "start", "words", "group_id", F.col("first.doc_id").alias("first_doc_id"), (~kept).alias("removed"))


def shared_paragraph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages that the documents share, with those to remove."""
    return shared_paragraphs(read_documents(spark, data_dir))
