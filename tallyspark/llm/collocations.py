"""Mine phrases whose words stand together more often than their parts would suggest.

No phrase is more frequent than a part of it.  So words are counted first, then pairs
of frequent words, and then longer phrases all of whose pairs are frequent.  The
frequent words are broadcast as a double-array trie, and each task follows all word
places of its texts through it at once, one byte after another.

Most phrases are rare, and there are far more of them than of words.  So phrases are
first counted by their hashes alone.  A table of bits, of fixed size, then tells which
may be frequent, and only those are spelled out and counted exactly.

The trie has a bounded size too.  Where the frequent words don't fit, only their first
letters are kept.  A cut trie or a full table lets more phrases be counted in vain, with
the same results.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_documents, stored
from tallyspark.llm.tries import Trie

FREQUENT = 30
WORDS = 4
FIRST = 2000
#: Percentage of a phrase's occurrences that lie inside one longer phrase, from which on it is dropped.
COVERED = 80
UNKNOWN = "und"
#: Bytes of frequent parts in a trie; it takes up to 16 times as much memory, mostly a third of that.
TRIE_BYTES = 6_000_000
#: Bytes of text that are counted together.
SLICE_BYTES = 4_000_000
#: Bits of the table that marks hashes of frequent phrases.
BITS = 27
#: Words of text for each part in which hashes are counted; a phrase length adds up to four bytes a word.
PART_WORDS = 2**22
#: Parts of a language's phrases that are ranked on their own first.
RANKED = 64

_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_BASE = 0x9E3779B97F4A7C15
_kept: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """The first powers of ``base``; as many as a usual slice of text needs are kept."""
    powers = _kept.get(base, np.zeros(0, np.uint64))
    if len(powers) < size:
        usual = SLICE_BYTES * 5 // 4
        powers = np.full(max(size, usual), base, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        if size <= usual:
            _kept[base] = powers
    return powers[:size]


class Words:
    """The words of some texts: ``text``, in which a space follows each, and where they start."""

    def __init__(self, texts: list[bytes]) -> None:
        raw = np.frombuffer(b"\n".join([b"", *texts, b""]).translate(_CLEAN), np.uint8)
        inside = (raw != 32) & (raw != 10)
        after = np.concatenate([[False], inside[:-1]])
        piece = np.cumsum(raw == 10, dtype=np.int32)[inside & ~after]
        self.text = np.where(inside, raw, np.uint8(32))[inside | after]
        self.ends = np.flatnonzero(self.text == 32)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])[:len(self.ends)]
        self.piece = piece

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from running sums."""
        size = len(self.text) + 1
        up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        sums = np.zeros(size, np.uint64)
        np.cumsum((self.text + np.uint64(1)) * up[1:], out=sums[1:])
        found = (sums[self.ends] - sums[self.starts]) * down[self.starts]
        found = (found ^ found >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return found ^ found >> np.uint64(29)

    def strings(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Phrases from each ``first`` word to each ``last``."""
        begins, sizes = self.starts[first], self.ends[last] - self.starts[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.text[places]))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """Texts by language, a bounded number of bytes at a time; a longer text comes with few others."""
    texts: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            texts.setdefault(lang, []).append(text.as_py())
            size += len(texts[lang][-1])
            if size >= SLICE_BYTES:
                yield texts
                texts, size = {}, 0
    if texts:
        yield texts


class Frequent:
    """Marks for the hashes of frequent phrases, and for few others.  The first bits of a hash name its part of the table."""

    def __init__(self, part_bits: int) -> None:
        self.part_bits = part_bits
        self.bits = np.zeros((2**part_bits, 2**(BITS - part_bits) // 8), np.uint8)

    def marked(self, hashes: np.ndarray) -> np.ndarray:
        inner = np.uint64(BITS - self.part_bits)
        slots = hashes >> np.uint64(64 - self.part_bits) << inner | hashes & (np.uint64(1) << inner) - np.uint64(1)
        return (self.bits.ravel()[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def _phrases(texts: dict[str, list[bytes]], lengths: list[int], known: dict[int, Trie | Frequent]) -> Iterator[tuple[str, Words, int, np.ndarray, np.ndarray]]:
    """Language, words, length, first words and 64-bit hashes of the phrases whose parts are all in ``known``, by number of words."""
    for lang, own in texts.items():
        words = Words(own)
        if not len(words.starts):
            continue
        single = words.hashes()
        right = {}
        for length in range(1, min(max(lengths), len(single)) + 1):
            places = len(single) - length + 1
            mixed = np.full(places, zlib.crc32(lang.encode()), np.uint64)
            for i in range(length):
                mixed = mixed * np.uint64(_BASE) + single[i:places + i]
            right[length] = words.piece[:places] == words.piece[length - 1:]
            if length > 1:
                right[length] &= right[length - 1][:-1] & right[length - 1][1:]
            if length in known:
                table = known[length]
                if isinstance(table, Frequent):
                    right[length] &= table.marked(mixed)
                else:
                    right[length] &= table.found(words.text, words.starts, table.root(lang.encode() + b"\n"))
            if length in lengths:
                first = np.flatnonzero(right[length])
                yield lang, words, length, first, mixed[first]


def count_phrases(docs: DataFrame, lengths: list[int], known: dict[int, Trie | Frequent]) -> DataFrame:
    """Occurrences ``lang, phrase, words, n`` of phrases of the given lengths in ``lang, text`` rows without nulls.

    Phrases with a part that is not in ``known``, which goes by number of words, are
    left out.  Inside one slice of text, phrases are told apart by 64-bit hashes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _slices(batches):
            for lang, words, length, places, hashes in _phrases(texts, lengths, shared.value):
                _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                first = places[first]
                columns = [pa.repeat(lang, len(n)), words.strings(first, first + length - 1), pa.repeat(pa.scalar(length, pa.int32()), len(n)), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "n"])

    rows = docs.mapInArrow(count, "lang string, phrase string, words int, n long")
    return rows.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def mark_frequent(docs: DataFrame, lengths: list[int], known: dict[int, Trie | Frequent], frequent: int, part_bits: int) -> Frequent:
    """Marks for all phrases of the given lengths with ``frequent`` occurrences; ``known`` as in ``count_phrases``.

    Hashes travel as packed lists, one for each part of the table and slice of text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _slices(batches):
            hashes = np.sort(np.concatenate([np.zeros(0, np.uint64), *(found[-1] for found in _phrases(texts, lengths, shared.value))]))
            more = np.zeros(len(hashes), bool)  # further copies of what is frequent in this slice already
            more[frequent:] = hashes[frequent:] == hashes[:-frequent]
            hashes = hashes[~more]
            parts = np.arange(2**part_bits, dtype=np.int32)
            offsets = np.append(np.searchsorted(hashes, parts.astype(np.uint64) << np.uint64(64 - part_bits)), len(hashes)).astype(np.int32) * np.int32(4)
            packed = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(hashes.astype(np.uint32))])
            yield pa.RecordBatch.from_arrays([pa.array(parts), packed], names=["part", "hashes"])

    def mark(rows: pa.Table) -> pa.Table:
        hashes = np.sort(np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint32))
        often = hashes[frequent - 1:][hashes[frequent - 1:] == hashes[:max(len(hashes) - frequent + 1, 0)]]
        bits = np.zeros(2**(BITS - part_bits), bool)
        bits[often & np.uint32(len(bits) - 1)] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()] if len(often) else [None], pa.binary())})

    marks = Frequent(part_bits)
    packed = docs.mapInArrow(pack, "part int, hashes binary")
    for row in packed.groupBy("part").applyInArrow(mark, "part int, bits binary").where("bits is not null").collect():  # one row for each part of the table
        marks.bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return marks


def trie_of(phrases: DataFrame, limit: int = TRIE_BYTES) -> Trie | None:
    """A trie of ``lang, phrase`` rows, of their first letters if all would take over ``limit`` bytes, or None if even those do."""
    whole = F.concat("phrase", F.lit(" "))
    for letters in (None, 24, 16, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1):
        keys = phrases.select(F.concat("lang", F.lit("\n"), whole if letters is None else F.left(whole, F.lit(letters))).alias("key")).distinct()
        if (keys.agg(F.sum(F.octet_length("key"))).first()[0] or 0) <= limit:
            return Trie([key.encode() for key in keys.toPandas()["key"]])
    return None


def frequent_phrases(docs: DataFrame, frequent: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """Counts ``lang, phrase, words, n`` of all phrases of up to four words with ``frequent`` occurrences, and ``lang, total`` of all words."""
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    enough = F.col("n") >= frequent
    every = stored(count_phrases(docs, [1], {}), "words")
    words = every.where(enough)
    part_bits = min(max(6, ((every.agg(F.sum("n")).first()[0] or 0) // PART_WORDS).bit_length()), BITS - 3)
    trie = trie_of(words)
    pairs = mark_frequent(docs, [2], {1: trie} if trie else {}, frequent, part_bits)
    longer = mark_frequent(docs, list(range(3, WORDS + 1)), {2: pairs}, frequent, part_bits)
    phrases = count_phrases(docs, list(range(2, WORDS + 1)), {2: pairs, **dict.fromkeys(range(3, WORDS + 1), longer)})
    return words.union(stored(phrases.where(enough), "phrases")), every.groupBy("lang").agg(F.sum("n").alias("total"))


def _parts(first: F.Column, length: F.Column) -> F.Column:
    return F.array_join(F.slice("list", first, length), " ")


def collocations(docs: DataFrame, first: int = FIRST, frequent: int = FREQUENT) -> DataFrame:
    """The ``first`` collocations of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    ``a``, ``l`` and ``r`` count the phrase and the two parts it falls into where
    its score is lowest; ``n`` counts all words of the language.  Phrases that
    mostly stand inside a longer one are left out.  Null texts are empty, and null
    languages are ``und``.  A table without frequent phrases gives no rows.  Repeated
    rows count each time, and only ``lang`` and ``text`` are read.
    """
    counts, totals = frequent_phrases(docs, frequent)
    phrases = counts.where("words > 1").withColumn("list", F.split("phrase", " "))

    inner = F.explode(F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(list, i, k), ' '))))"))
    covers = phrases.where("words > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = phrases.join(covers, ["lang", "phrase"], "left").where(F.coalesce(F.expr(f"100 * cast(longer as decimal(20)) < {COVERED} * cast(n as decimal(20))"), F.lit(True)))

    cuts = free.select("lang", "phrase", "words", "list", "n", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", _parts(F.lit(1), F.col("cut")).alias("left"),
                       _parts(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = cuts.withColumn("score", F.expr("(cast(2000000 as decimal(7)) * cast(a as decimal(20))) div (cast(l as decimal(20)) + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    order = F.desc("low.score"), F.desc("a"), "phrase"
    apart = W.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED))).orderBy(*order)  # no task sorts a whole language
    leading = lowest.withColumn("rank", F.row_number().over(apart)).where(F.col("rank") <= first)
    best = leading.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= first)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "low.l", "low.r", F.col("total").alias("n"), "low.score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(read_documents(spark, data_dir))
