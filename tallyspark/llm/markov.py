"""Score texts with a hidden Markov language model.

Latent states emit word classes, and a class emits its words by their counts in
the training texts.  Frequent words are classes of their own, others share one
by ending.  So the word counts may grow with the corpus, while the trained
tables keep their size.  Training starts from a small sample; then every pass of
Baum-Welch sums expected counts over all training texts, partition by partition.
The scaled forward recursion gives the exact probability of a whole text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import in_fold, read_documents, row_slices, stored

STATES = 6
#: Words that are classes of their own, and classes that others share by ending.
FREQUENT, ENDINGS = 2000, 500
UNKNOWN, END, PAD = FREQUENT + ENDINGS, FREQUENT + ENDINGS + 1, FREQUENT + ENDINGS + 2
CLASSES = FREQUENT + ENDINGS + 2
#: Texts of the first, local training, the length of the piece it takes of longer ones, and its passes; then passes over all whole texts.
SAMPLE_ROWS, SAMPLE_CHARS, SAMPLE_PASSES, PASSES = 400, 50_000, 25, 2
#: Training cuts texts into stretches of so many words; scoring does not.
STRETCH = 256
#: Most texts that are scored together, with one list of their words, and most bytes unless one text is longer.
BLOCK_ROWS, BLOCK_BYTES = 4096, 32 << 20


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


class Classes(dict):
    """Class of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            for old in [w for w, c in self.items() if c >= FREQUENT]:
                del self[old]
        found = self[word] = FREQUENT + zlib.crc32(word[-3:]) % ENDINGS
        return found


def stretches(texts: list[str | None], classes: Classes) -> np.ndarray:
    """Classes of all words and ends, one column a stretch, padded."""
    columns = []
    for text in texts:
        sequence = [*map(classes.__getitem__, words_of(text)), END]
        columns += [sequence[i:i + STRETCH] for i in range(0, len(sequence), STRETCH)]
    table = np.full((STRETCH, len(columns)), PAD)
    for i, column in enumerate(columns):
        table[:len(column), i] = column
    return table


def expected_counts(table: np.ndarray, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions of the stretches, in one array; padding counts for nothing."""
    steps, width = table.shape
    seen = np.vstack([emits.T, np.ones(STATES)])[table]
    forward, scale = np.empty(seen.shape), np.empty((steps, width, 1))
    state = np.broadcast_to(start, (width, STATES))
    for t in range(steps):
        state = (state @ moves if t else state) * seen[t]
        scale[t, :, 0] = state.sum(1)
        state = forward[t] = state / scale[t]
    backward, later = np.empty(seen.shape), np.ones((width, STATES))
    for t in range(steps - 1, -1, -1):
        backward[t] = later
        later = (later * seen[t] / scale[t]) @ moves.T
    shares = forward * backward
    arrived = seen * backward / scale * (table != PAD)[:, :, None]
    moved = moves * (forward[:-1].reshape(-1, STATES).T @ arrived[1:].reshape(-1, STATES))
    flat = table.ravel()
    emitted = np.stack([np.bincount(flat, shares[:, :, k].ravel(), CLASSES + 1)[:CLASSES] for k in range(STATES)])
    return np.concatenate([shares[0].sum(0), moved.ravel(), emitted.ravel()])


def estimate(counts: np.ndarray, masses: np.ndarray, unseen: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, move and emission probabilities, smoothed towards even moves and the classes' own shares.

    ``unseen`` is the probability of a word that training lacks, alike in all states.
    """
    start, moves, emits = np.split(counts, [STATES, STATES + STATES**2])
    moves, emits = moves.reshape(STATES, STATES) + 0.1, emits.reshape(STATES, CLASSES) + 10 * masses
    emits[:, UNKNOWN] = 0
    emits *= (1 - unseen) / emits.sum(1, keepdims=True)
    emits[:, UNKNOWN] = unseen
    return (start + 0.1) / (start + 0.1).sum(), moves / moves.sum(1, keepdims=True), emits


def log_likelihoods(sequences: list[np.ndarray], start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each class sequence, by the scaled forward recursion over all at once."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    lengths = np.array([len(sequences[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    flat, by_class = np.concatenate([sequences[i] for i in order]), np.ascontiguousarray(emits.T)
    result, state = np.zeros(len(order)), np.broadcast_to(start, (len(order), STATES))
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    for t, alive in enumerate(running):
        state = (state[:alive] @ moves if t else state) * by_class[flat[starts[:alive] + t]]
        total = state.sum(1)
        result[:alive] += np.log10(total)
        state = state / total[:, None]
    scores = np.empty(len(order))
    scores[order] = result
    return scores


def in_blocks(docs: DataFrame) -> DataFrame:
    """Store ``doc_id, learn, text`` rows with a ``block``, which at most ``BLOCK_ROWS`` rows share, whatever their ids.

    A block also ends before it passes ``BLOCK_BYTES``, so that only a text
    longer than that makes a larger one, by itself.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, size = TaskContext.get().partitionId() << 32, 0, 0
        for batch in row_slices(batches):
            blocks = []
            for length in pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist():
                if rows == BLOCK_ROWS or (rows and size + length > BLOCK_BYTES):
                    block, rows, size = block + 1, 0, 0
                rows, size = rows + 1, size + length
                blocks.append(block)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(blocks, pa.int64())], names=[*batch.schema.names, "block"])

    rows = docs.select(F.col("doc_id").cast("long"), "learn", "text")
    return stored(rows.mapInArrow(cut, "doc_id long, learn boolean, text string, block long"), "markov-texts")


def _block_words(texts: DataFrame) -> DataFrame:
    """Each word of each block with its count in all training texts; ``first`` marks one row a word."""
    schema = pa.schema([("block", pa.int64()), ("word", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, BLOCK_ROWS):
            trained: dict[int, Counter] = {}
            for block, learn, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                own = trained.setdefault(block, Counter())
                own.update(words_of(text) if learn else dict.fromkeys(words_of(text), 0))
            for block, own in trained.items():
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(own), pa.int64()), pa.array(list(own), pa.binary()),
                                                  pa.array(list(own.values()), pa.int64())], schema=schema)

    found = texts.select("block", "learn", "text").mapInArrow(count, "block long, word binary, n long")
    return stored(found.selectExpr("block", "word", "sum(n) over (partition by word) as n",
                                   "row_number() over (partition by word order by block) = 1 as first"), "markov-words")


def _train(texts: DataFrame, frequent: dict[bytes, int], masses: np.ndarray, unseen: float, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    learned = texts.where("learn").select("text")
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(rows, 1))) < SAMPLE_ROWS
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int")
    piece = F.substring(F.col("text"), start + 1, F.lit(SAMPLE_CHARS)).alias("text")
    sample = [r["text"] for r in texts.where("learn").where(chosen).select(piece).limit(2 * SAMPLE_ROWS).collect()]
    random = np.random.default_rng(0)
    model = estimate(np.concatenate([np.ones(STATES), (np.eye(STATES) * 50).ravel(),
                                     (masses * random.gamma(1, 1, (STATES, CLASSES)) * 1e4).ravel()]), masses, unseen)
    if not sample:
        return model
    table = stretches(sample, Classes(frequent))
    for _ in range(SAMPLE_PASSES):
        model = estimate(expected_counts(table, *model), masses, unseen)

    for _ in range(PASSES):
        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            classes, total = Classes(frequent), np.zeros(STATES * (1 + STATES + CLASSES))
            for batch in row_slices(batches):
                table = stretches(batch.column(0).to_pylist(), classes)
                for i in range(0, table.shape[1], 512):
                    total += expected_counts(table[:, i:i + 512], *model)
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(total[places])], names=["place", "n"])

        summed = learned.mapInArrow(count, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(STATES * (1 + STATES + CLASSES))
        counts[summed["place"]] = summed["n"]
        model = estimate(counts, masses, unseen)
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Score ``doc_id, text, learn`` rows with a model of those where ``learn`` is true.

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score,
    score``: log10 probabilities under single-word counts and under the model.
    A text's end counts as a token; null and empty texts hold it alone.  Words
    without a count in training are one unknown word to both scores.
    """
    texts = in_blocks(docs)
    words = _block_words(texts)
    vocabulary = words.where("first and n > 0").select("word", "n")
    ends = texts.where("learn").count()
    known, tokens, once = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    known, tokens = known + (ends > 0), tokens + ends
    room = tokens + known + 1
    often = vocabulary.where(F.col("n") * (8 * FREQUENT) >= tokens)  # few enough to sort at any size
    frequent = {bytes(r["word"]): i for i, r in enumerate(often.orderBy(F.desc("n"), "word").limit(FREQUENT).collect())}

    def weigh(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, total = Classes(frequent), np.zeros(CLASSES)
        for part in parts:
            total += np.bincount([classes[w] for w in part["word"]], part["n"] + 1, CLASSES) if len(part) else 0
        yield pd.DataFrame({"class": np.arange(CLASSES), "n": total})

    summed = vocabulary.mapInPandas(weigh, "class int, n double").groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    masses = np.zeros(CLASSES)
    masses[summed["class"]] = summed["n"]
    masses[[UNKNOWN, END]] = 1, ends + 1
    masses /= masses.sum()
    start, moves, emits = _train(texts, frequent, masses, (once + 1) / (tokens + 2), ends)

    def score(part: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        counts, classes = listed["n"].to_numpy(np.int64), Classes(frequent)
        place = {word: i for i, word in enumerate(listed["word"])}
        place[None] = len(listed)
        counts = np.append(counts, ends)
        kinds = np.array([classes[w] if n else UNKNOWN for w, n in zip(listed["word"], counts)] + [END])
        single = np.log10((counts + 1) / room)
        inside = single - np.log10(np.maximum(masses[kinds], 1e-300))
        found = [np.array([*map(place.__getitem__, words_of(t)), place[None]]) for t in part["text"]]
        latent = log_likelihoods([kinds[f] for f in found], start, moves, emits)
        return pd.DataFrame({
            "doc_id": part["doc_id"].astype("Int64"), "learn": part["learn"], "n_tokens": [len(f) for f in found],
            "n_known": [int((counts[f] > 0).sum()) for f in found], "train_tokens": tokens,
            "base_score": [single[f].sum() for f in found], "score": latent + [inside[f].sum() for f in found]})

    return (texts.groupBy("block").cogroup(words.select("block", "word", "n").groupBy("block")).applyInPandas(
        score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = score_texts(docs.select(F.col("doc_id").cast("long"), "text", (~held_out).alias("learn")))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
