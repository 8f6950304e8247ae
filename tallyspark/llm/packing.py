"""Pack tokenized documents into fixed-length training sequences.

Documents become token ids, with id 0 after each.  Only those longer than a
sequence are cut.  Pieces then go into as few sequences as best-fit decreasing
finds: longest first, each into the open sequence with the least room that
still takes it.  A segment tree over the possible amounts of room finds it in
logarithmic time.  Pieces are packed in groups of bounded size, each of which
leaves about one sequence partly filled.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_documents, row_slices, stored

CAPACITY = 2048
END = (0).to_bytes(4, "little")
#: Ranks of a byte-level vocabulary and the pattern that cuts texts for it.
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary with its special tokens, each of which has an id of its own.
TOKENIZER = "byte_bpe_50k.json"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space that is too long for the pattern; it is one word but for its last character before other text.
LONG_SPACE = re.compile(r"(?<!\s)[ \t\n\r\f\v\xa0]{1000,}+(?!\s)")
#: Pieces that one task packs together.
GROUP = 50_000
#: Words whose ids a task remembers before it starts afresh.
MEMORY = 400_000


class WordEncoder(dict):
    """Token ids, little-endian and four bytes each, remembered word by word.

    A single space between two other characters always starts a token, and a
    single line break is a token by itself, so words can be encoded apart and
    their ids joined.  Texts with any other white space are encoded whole.
    """

    irregular = re.compile(r"\s\s|^\s|\s\Z|\0")

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, TOKENIZER), encoding="utf-8") as file:
            self.special = {token["content"]: token["id"].to_bytes(4, "little") for token in json.load(file)["added_tokens"]}
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        self.model = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def whole(self, text: str) -> bytes:
        found = []

        def add(part: str, model) -> None:
            if part:
                found.append(model.encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes())

        for part in self.specials.split(text):
            if part in self.special:
                found.append(self.special[part])
                continue
            start = 0
            for run in LONG_SPACE.finditer(part):
                end = run.end() - (run.end() < len(part))
                add(part[start:run.start()], self.model)
                add(part[run.start():end], self.space)
                start = end
            add(part[start:], self.model)
        return b"".join(found)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        ids = self[word] = b"".join(i.to_bytes(4, "little") for i in self.model.encode_ordinary(word))
        return ids

    def encode(self, text: str) -> bytes:
        if not text or self.irregular.search(text) or self.specials.search(text):
            return self.whole(text)
        words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  Null and empty texts
    give one piece that holds only the end id.  Of a long document, the first
    piece takes what is left over when the others are full.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_dir)
        for batch in row_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + END
                size = len(ids) // 4
                bounds = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    columns = [F.col("doc_id").cast("long"), F.col("text")]
    return docs.select(*columns).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class RoomTree:
    """Open sequences by remaining room; counts in a segment tree find the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The open sequence with the least room of at least ``need``, and that room."""
        node = self.leaves + need
        while not self.counts[node]:
            while node & 1:  # a right child: what lies right of it hangs higher up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each length, packed longest first."""
    sequences, offsets, used = [0] * len(lengths), [0] * len(lengths), 0
    rooms = RoomTree(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.take(lengths[i])
        if found is None:
            found, used = (used, capacity), used + 1
        sequences[i], room = found
        offsets[i] = capacity - room
        rooms.put(room - lengths[i], sequences[i])
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` of 1 to ``capacity``.

    Every piece lies in one sequence, and each sequence is filled from offset 0
    without gaps.  The table must be stored, since its rows are numbered twice.
    """
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pack-pieces")
    full = rows.where(F.col("length") == capacity).select(
        *pieces.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = rows.where(F.col("length") < capacity)
    groups = max(1, -(-short.count() // group))

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_row")
        sequences, offsets = best_fit(part["length"].tolist(), capacity)
        base = int(part["_group"].iloc[0]) << 32
        return part.drop(columns=["_row", "_group"]).assign(sequence_id=[base + s for s in sequences], offset=offsets)

    packed = (short.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
              .groupBy("_group").applyInPandas(fill, full.schema))
    return full.unionByName(packed)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; pieces are known by place, length and the crc32 of their ids.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(read_documents(spark, data_dir))
