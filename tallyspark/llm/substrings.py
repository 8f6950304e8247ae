"""Remove long byte strings that stand more than once in the corpus.

Every string of 200 bytes is filed under the smallest hash among its 64-byte
parts.  Equal strings have equal smallest hashes, so they meet in one shard,
wherever they stand.  Neighbouring strings mostly share that hash and travel as
one piece of text; pieces whose hash stands only once in the corpus stay behind.
Each shard then builds a suffix array over its pieces by Larsson-Sadakane
refinement: suffixes are sorted by eight bytes, and groups of equals are refined
by the ranks further on, up to 200 bytes.  Suffixes that stay equal are repeats.

A hash that stands at very many places would overfill its shard.  Its strings are
filed one by one under a hash of all their bytes instead, and those whose own
hash stands only once stay behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_documents, row_slices, stored

LENGTH = 200
PART = 64
WINDOW = LENGTH - PART + 1
#: Bits of the table that marks hashes seen twice; a full table costs speed, never results.
BITS = 26
#: Bytes of text that a shard holds on average.
SHARD_BYTES = 4_000_000
#: Places of a hash from which on its strings are filed one by one; each place adds up to 336 bytes.
CROWD = 12_000

#: Places, as pairs of text id and first byte, by key and piece of text.
Pieces = dict[tuple[int, bytes], list[int]]

_TOP = np.uint64(2**64 - 1)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def _powers(base: int) -> np.ndarray:
    powers = np.full(_BLOCK + LENGTH, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def part_hashes(data: np.ndarray, length: int = PART) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on, by running sums within blocks."""
    found = []
    for start in range(0, len(data) - length + 1, _BLOCK):
        block = data[start:start + _BLOCK + length - 1].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * _UP[:len(block)], out=sums[1:])
        hashes = (sums[length:] - sums[:-length]) * _DOWN[:len(block) - length + 1]
        hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(hashes ^ hashes >> np.uint64(29))
    return np.concatenate(found)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    blocks = np.full(-(-len(values) // width) * width, _TOP)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:len(values) - width + 1], left[width - 1:len(values)])


def filed_under(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash that each 200-byte string is filed under, and those hashes once for each place they stand at."""
    hashes = part_hashes(data)
    smallest = window_minimum(hashes, WINDOW)
    edge = np.full(WINDOW - 1, _TOP)
    largest = ~window_minimum(np.concatenate([edge, ~smallest, edge]), WINDOW)  # of the strings that cover each place
    return smallest, hashes[largest == hashes]


def repeated_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the ``starts`` begin 200 bytes that begin at another one too."""
    size = len(text)
    padded = np.concatenate([text, np.zeros(LENGTH, np.uint8)])
    keys = np.zeros(size, np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i:size + i]
    order = np.argsort(keys, kind="stable")
    ranks = np.zeros(size + LENGTH, np.int64)
    ordered = keys[order]
    ranks[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
    ranks[order] = _first_places(ranks[order])
    tied = order
    for further in (8, 16, 32, 64, LENGTH - 128):
        own = ranks[tied]
        same = np.concatenate([[False], own[1:] == own[:-1], [False]])
        tied = tied[same[1:] | same[:-1]]  # suffixes alone in their group are sorted already
        keys = ranks[tied] * (size + 1) + ranks[tied + further]
        again = np.argsort(keys, kind="stable")
        tied, keys = tied[again], keys[again]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        groups = ranks[tied]
        begins = np.concatenate([[True], groups[1:] != groups[:-1]])[:len(keys)]
        place = np.arange(len(keys))
        ranks[tied] = groups + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(begins, place, 0))
    _, group, count = np.unique(ranks[starts], return_inverse=True, return_counts=True)
    return count[group] > 1


def _first_places(groups: np.ndarray) -> np.ndarray:
    """Number sorted groups by the place of their first member, from 1."""
    place = np.arange(len(groups))
    return np.maximum.accumulate(np.where(np.concatenate([[True], groups[1:] != groups[:-1]]), place, 0)) + 1


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes & np.uint64(2**BITS - 1)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _often_seen(texts: DataFrame, hashes_of: Callable[[np.ndarray], np.ndarray], *least: int) -> list[np.ndarray]:
    """For each of ``least``, a table of bits, of fixed size, with a bit for every hash that stands at so many places."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 2048):
            found = [hashes_of(np.frombuffer(d, np.uint8)) for d in batch.column(0).to_pylist() if len(d) >= LENGTH]
            hashes, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts, pa.int64())], names=["hash", "n"])

    counted = texts.select("data").mapInArrow(find, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min(least))
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    words = counted.groupBy(F.shiftright(F.col("hash").bitwiseAND(2**BITS - 1), 6).alias("word")).agg(
        *(F.bit_or(F.when(F.col("n") >= n, bit).otherwise(F.lit(0).cast("long"))).alias(f"bits{i}") for i, n in enumerate(least)))
    rows, tables = words.toPandas(), []
    for i in range(len(least)):
        table = np.zeros(2**BITS // 64, np.int64)
        table[rows["word"]] = rows[f"bits{i}"]
        tables.append(table.view(np.uint64))
    return tables


def filed_pieces(texts: DataFrame) -> DataFrame:
    """Text that may be repeated, as ``key, piece, places``; equal strings of 200 bytes have an equal key once at least.

    ``places`` lists the ``text_id`` and first byte of each place in turn.
    """
    share = texts.sparkSession.sparkContext.broadcast
    twice, crowds = _often_seen(texts, lambda data: filed_under(data)[1], 2, CROWD)
    seen, crowded, strings = share(twice), None, None
    if crowds.any():
        crowded = share(crowds)
        strings = share(_often_seen(texts, lambda data: part_hashes(data, LENGTH)[_marked(crowded.value, filed_under(data)[0])], 2)[0])

    def spread(pieces: Pieces) -> tuple[Pieces, Pieces]:
        """Pieces that stand here twice are repeats wherever they go, so only their first place has to meet others."""
        known = {(hash((key, *where[:2])), piece): where for (key, piece), where in pieces.items() if len(where) > 2}
        return known, {k: where[:2] for k, where in pieces.items()}

    def one_by_one(pieces: Pieces) -> Pieces:
        """The strings of crowded pieces, each under a hash of all its bytes."""
        known, firsts = spread(pieces)
        single: Pieces = {}
        for (_, piece), (text_id, low) in firsts.items():
            hashes = part_hashes(np.frombuffer(piece, np.uint8), LENGTH)
            for i in np.flatnonzero(_marked(strings.value, hashes)).tolist():
                single.setdefault((int(hashes[i].view(np.int64)), piece[i:i + LENGTH]), []).extend((text_id, low + i))
        again, single = spread(single)
        return known | again | single

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 2048):
            pieces: Pieces = {}
            many: Pieces = {}
            for text_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if len(data) < LENGTH:
                    continue
                smallest, _ = filed_under(np.frombuffer(data, np.uint8))
                bounds = np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, [len(smallest)]])
                own = smallest[bounds[:-1]]
                wanted = np.flatnonzero(_marked(seen.value, own))
                crowd = _marked(crowded.value, own[wanted]) if crowded else np.zeros(len(wanted), bool)
                for key, low, high, full in zip(own[wanted].view(np.int64).tolist(), bounds[wanted].tolist(), bounds[wanted + 1].tolist(), crowd.tolist()):
                    (many if full else pieces).setdefault((key, data[low:high + LENGTH - 1]), []).extend((text_id, low))
            found = [*pieces.items(), *(one_by_one(many).items() if many else ())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for (k, _), _ in found], pa.int64()), pa.array([p for (_, p), _ in found], pa.binary()),
                 pa.array([where for _, where in found], pa.list_(pa.int64()))], names=["key", "piece", "places"])

    return texts.select("text_id", "data").mapInArrow(cut, "key long, piece binary, places array<long>")


def _joined(found: np.ndarray) -> pd.DataFrame:
    """One ``text_id, spans`` row a text, from rows of text id, start and end, with touching spans joined."""
    text_id, low, high = found[np.lexsort((found[:, 1], found[:, 0]))].T
    other = np.concatenate([[True], text_id[1:] != text_id[:-1]])[:len(text_id)]
    apart = np.cumsum(other) * (high.max(initial=0) + 1)  # puts the texts one after another
    reach = np.maximum.accumulate(apart + high)
    begins = np.flatnonzero(np.concatenate([[True], (apart + low)[1:] > reach[:-1]])[:len(text_id)])
    ends = np.append(begins[1:], len(text_id))[:len(begins)] - 1
    spans = np.column_stack([low[begins], (reach - apart)[ends]])
    first = np.flatnonzero(other[begins])
    lists = np.split(spans.ravel(), 2 * first[1:]) if len(first) else []
    return pd.DataFrame({"text_id": text_id[begins][first], "spans": pd.Series(lists, dtype=object)})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Bytes that repeated strings cover, as ``text_id, spans`` from ``text_id, data`` rows.

    ``spans`` lists start and end of each span in turn.  A text has one row for each
    shard that found any, and spans of different rows may overlap.
    """
    def match(part: pd.DataFrame) -> pd.DataFrame:
        places: dict[bytes, list[np.ndarray]] = {}
        for piece, where in zip(part["piece"], part["places"]):
            places.setdefault(bytes(piece), []).append(np.asarray(where).reshape(-1, 2))
        pieces = list(places)
        sizes = np.array([len(p) for p in pieces])
        offsets = np.cumsum(sizes) - sizes
        counts = sizes - LENGTH + 1
        first = np.cumsum(counts) - counts
        starts = np.arange(counts.sum()) + np.repeat(offsets - first, counts)
        repeated = repeated_starts(np.frombuffer(b"".join(pieces), np.uint8), starts)
        found = []
        for piece, low, count in zip(pieces, first, counts):
            where = np.concatenate(places[piece])
            marks = np.ones(count, bool) if len(where) > 1 else repeated[low:low + count]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
            for a, b in zip(edges[::2], edges[1::2]):
                found.append(np.column_stack([where[:, 0], where[:, 1] + a, where[:, 1] + b + LENGTH - 1]))
        return _joined(np.concatenate([np.zeros((0, 3), np.int64), *found]))

    volume = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("key"), F.lit(max(1, volume // SHARD_BYTES)))
    return filed_pieces(texts).groupBy(shard.alias("shard")).applyInPandas(match, "text_id long, spans array<long>")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text all bytes that lie in a repeated 200-byte string: ``doc_id, n_bytes, spans, kept``.

    ``spans`` lists the removed runs as start and end, ``kept`` holds the other
    bytes.  Null texts count as empty.  Rows with equal id and text repeat each
    other in full.  Matches never cross texts.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("text_id"), data.alias("data"))
    spans = repeated_spans(texts).groupBy("text_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(parts):
            runs, kept = [], []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                merged: list[list[int]] = []
                for low, high in sorted(zip(spans[::2], spans[1::2])) if spans else ():
                    if merged and low <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], high)
                    else:
                        merged.append([low, high])
                edges = [0, *(x for run in merged for x in run), len(data)]
                runs.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes = pa.array([len(d) for d in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(runs, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "spans", "kept"])

    joined = texts.join(stored(spans, "repeated-spans"), "text_id", "left").select("doc_id", "data", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings takes from each document, and a digest of the rest."""
    return without_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
