"""Identify the languages of texts, also of texts that mix several.

A text is taken for a mixture of languages, each drawing n-grams by its own
likelihoods.  Expectation-maximisation estimates the share of every language.
Then sets of one, two and more of the largest shares are compared by penalised
likelihood, so that a further language counts only if it explains clearly more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.tables import in_fold, read_documents, row_slices

#: Labelled texts of each language, chosen by hash, from which its likelihoods are learned.
TRAINING_ROWS = 20_000
#: N-grams of three bytes are counted in so many bins.
BINS = 1 << 15
ROUNDS = 12
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """Counts of the lower-cased text's byte trigrams by bin."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(17), minlength=BINS)


def learn_languages(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Language names and likelihoods, one row a bin, from ``text, lang`` rows.

    At most about ``rows`` texts of each language are used, and all of those with
    fewer.  The result holds ``BINS`` numbers a language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    labelled = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), "n") < rows).select("text", "lang")
    schema = pa.schema([("lang", pa.string()), ("bin", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in row_slices(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[lang] = totals.get(lang, 0) + gram_counts(text)
        for lang, counts in totals.items():
            bins = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bins), pa.string()), pa.array(bins, pa.int32()),
                                              pa.array(counts[bins], pa.int64())], schema=schema)

    counts = labelled.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BINS, len(names)), 0.5)
    np.add.at(table, (counts["bin"].to_numpy(np.int64), np.searchsorted(names, counts["lang"].to_numpy(str)) if names else []), counts["n"].to_numpy(float))
    return names, table / table.sum(0)


def language_shares(text: str, likelihoods: np.ndarray) -> np.ndarray:
    """Share of each language in the text; those outside the selected set have 0."""
    counts = gram_counts(text)
    bins = np.flatnonzero(counts)
    weights, table = counts[bins].astype(float), likelihoods[bins]
    total = weights.sum()

    def fit(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        own = table[:, chosen]
        shares = np.full(len(chosen), 1 / len(chosen))
        for _ in range(ROUNDS if len(chosen) > 1 else 0):
            shares = shares * (weights / (own @ shares) @ own) / total
        return shares, float(weights @ np.log(own @ shares))

    every = np.arange(table.shape[1])
    order = np.argsort(-fit(every)[0], kind="stable")
    # Neighbouring trigrams share letters: three of them count as one observation.
    penalty = 3 * np.log(total + 1)
    single = weights @ np.log(table)
    best = np.array([int(np.argmax(single))])
    shares, likelihood = np.ones(1), float(single.max())
    for size in range(2, len(order) + 1):
        more, better = fit(order[:size])
        if better - likelihood <= penalty * (size - len(best)):
            break
        best, shares, likelihood = order[:size], more, better
    result = np.zeros(len(every))
    result[best] = shares
    return result


def identify_languages(docs: DataFrame, names: list[str], likelihoods: np.ndarray) -> DataFrame:
    """Add ``lang_pred``, the language with the largest share, ``score``, that share, and ``languages``, all found.

    ``docs`` has ``text`` as its last column.  Null texts and texts without a
    letter get ``und``, score 0 and no languages.  Rows are judged one by one.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(likelihoods)
    kept = docs.drop("text")
    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("languages", T.ArrayType(T.StringType()))])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            found = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                if not names or text is None or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0, []))
                    continue
                shares = language_shares(text, model.value)
                top = int(np.argmax(shares))
                found.append((names[top], float(min(shares[top], 1.0)), [names[i] for i in np.argsort(-shares, kind="stable") if shares[i] > 0]))
            new = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.list_(pa.string())))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=[*batch.schema.names[:-1], "lang_pred", "score", "languages"])

    return docs.mapInArrow(judge, schema)


def _held_out() -> Column:
    return in_fold(F.col("doc_id"), 4, 2)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, data_dir)
    names, likelihoods = learn_languages(docs.where(~_held_out()))
    return identify_languages(docs.select("doc_id", _held_out().alias("held_out"), "text"), names, likelihoods)


def with_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told; those without a ``lang`` get the predicted one.

    Without any labels to learn from, all documents that have a letter stay as they are.
    """
    names, likelihoods = learn_languages(docs)
    if not names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    everything = F.struct(*docs.columns).alias("doc")
    judged = identify_languages(docs.select(everything, "text"), names, likelihoods).where(F.col("lang_pred") != UNKNOWN)
    return judged.select(*[F.coalesce("doc.lang", "lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])
