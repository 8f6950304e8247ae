"""Find near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set if more than half of the text's shingle hashes have
it.  Texts are linked if their fingerprints differ in at most two bits.  Cut in
two halves, such a pair has a half that differs in at most one bit, so both
share that half with the same one bit left out.  Each distinct fingerprint is
therefore indexed under 64 such variants; equal variants are joined, and the
pairs verified.  Variants that many fingerprints share are not paired: there,
each fingerprint is listed under itself and its 64 neighbours at one bit.  Two
fingerprints meet in such a list exactly if they differ in at most two bits, and
no list holds more than 65.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.components import components
from tallyspark.llm.tables import read_documents, stored

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints that may share a variant and still be compared in pairs.
PAIRED = 16


def fingerprint(text: str | None) -> int:
    """The signed 64-bit SimHash of a text; 0 if it has no words."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) > SHINGLE_WORDS else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, shingles)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(T.LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all fingerprints ``fp`` which differ in at most two bits.

    Every such pair is linked, directly or through a third that is close to both.
    """
    variant = """transform(sequence(0, 63), i -> shiftleft(bigint(i), 32)
                 | (shiftrightunsigned(fp, 32 * (i div 32)) & 4294967295L & ~shiftleft(1L, i % 32)))"""
    entries = distinct.select("fp", F.explode(F.expr(variant)).alias("variant"))
    shared = entries.selectExpr("*", "count(*) over (partition by variant) as n").where("n > 1")
    shared = stored(shared, "simhash-variants")

    few = shared.where(F.col("n") <= PAIRED)
    pairs = few.alias("x").join(few.alias("y"), F.expr("x.variant = y.variant and x.fp < y.fp and bit_count(x.fp ^ y.fp) <= 2"))
    pairs = pairs.selectExpr("x.fp as a", "y.fp as b").distinct()

    crowded = shared.where(F.col("n") > PAIRED).select("fp").distinct()
    near = "concat(array(fp), transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i)))"
    lists = crowded.select("fp", F.explode(F.expr(near)).alias("near"))
    stars = lists.selectExpr("fp as a", "min(fp) over (partition by near) as b").where("a != b").distinct()
    return pairs.union(stars)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that near-equal fingerprints connect: ``doc_id, fp, component_id``.

    ``component_id`` is the smallest ``doc_id`` of the group.  Texts without
    words, null ones included, have fingerprint 0 and are linked like others.
    Null ids never name a group unless it has no other.
    """
    marked = stored(docs.select("doc_id", fingerprints("text").alias("fp")), "simhash-fingerprints")
    return marked.join(fingerprint_groups(marked), "fp").select("doc_id", "fp", "component_id")


def fingerprint_groups(marked: DataFrame) -> DataFrame:
    """``fp, root, component_id`` for each distinct fingerprint of stored ``doc_id, fp`` rows.

    ``root`` is the group's own fingerprint, and ``component_id`` its smallest ``doc_id``."""
    firsts = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = components(close_fingerprints(firsts.select("fp")))
    rooted = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return stored(rooted.join(groups, "root").select("fp", "root", "component_id"), "simhash-groups")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id; columns are those of ``docs``.

    Groups go by fingerprint, so unrelated texts stay even if they share an id or
    have none.  A null id counts as the largest, and of documents with equal ids the
    choice depends on their contents only.  Texts without words are near-duplicates
    of each other.  Texts are read whole, however long.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*docs.columns))
    marked = stored(docs.select("doc_id", fingerprints("text").alias("fp"), order.alias("order")), "simhash-fingerprints")
    kept = (marked.join(fingerprint_groups(marked), "fp").groupBy("root")
            .agg(F.min(F.struct("order", "fp")).alias("kept")).select(F.col("kept.order").alias("_order")))
    named = docs.withColumn("_order", order)
    return named.join(kept, "_order", "left_semi").dropDuplicates(["_order"]).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    grouped = near_duplicates(read_documents(spark, data_dir))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
