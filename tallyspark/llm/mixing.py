"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis): taking documents by rising key is a weighted sample
without replacement.  Each source gets a budget of words.  Complete epochs over
the source come first; the rest of the budget takes documents by rising key
until their summed sizes reach it.

Only column functions are used.  Texts are never shuffled: a first pass keeps
one small row per document, from which each source's cut-off key follows, and
the decision for a document needs its own key and its source's row alone.  The
cut-off is found from sums over key ranges, then inside one range, so that a
source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_documents, stored, word_count

#: Weights given to the sources in turn, in code point order of their names.
WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MAX_EPOCHS = 3
#: Ranges of keys whose sizes are summed to find each source's cut-off.
RANGES = 4096


def prose_quality(text: Column, size: Column) -> Column:
    """Quality weight in (0, 1]: highest where words have the mean length of prose, 6 characters."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.coalesce(1 / (1 + F.abs(F.ln(F.greatest(mean, F.lit(1.0)) / 6))), F.lit(1.0))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """Each row with ``_size``, ``_key`` and ``_range``, which rises with the key."""
    size = word_count(F.col("text"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    docs = docs.withColumn("_size", size)
    docs = docs.withColumn("_key", -F.ln(uniform) / prose_quality(F.col("text"), F.col("_size")))
    return docs.withColumn("_range", F.least(F.floor((1 - F.exp(-F.col("_key"))) * RANGES), F.lit(RANGES - 1)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets for ``(source, source_size)`` rows: weighted shares of the total, capped per source.

    What a capped source cannot take is shared again by weight.  Sorted by cap
    over weight, the capped sources come first, so one running sum finds them.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(WEIGHTS) + 1
    named = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), turn))
    named = named.withColumn("_cap", F.col("source_size").cast("double") * MAX_EPOCHS)
    by_ratio = W.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everything = by_ratio.rowsBetween(W.unboundedPreceding, -1), W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    capped = F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weights = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped) / weights
    levels = named.withColumn("_level", level).withColumn("_open", F.col("_level") <= F.col("_cap") / F.col("_weight"))
    share = F.min(F.when(F.col("_open"), F.struct(F.col("_cap") / F.col("_weight"), F.col("_level")))).over(everything)
    return levels.select(
        "source", "source_size",
        F.least(F.col("_cap"), F.coalesce(share["_level"] * F.col("_weight"), F.col("_cap"))).alias("target"))


def _cut_offs(keyed: DataFrame) -> DataFrame:
    """One row per source: its target, complete epochs, and where the last, partial epoch ends."""
    per_range = keyed.groupBy("source", "_range").agg(F.sum("_size").alias("_words"))
    targets = source_targets(per_range.groupBy("source").agg(F.sum("_words").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("_epochs", epochs).withColumn(
        "_budget", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
    targets = stored(targets.withColumnRenamed("source", "_source"), "mix-targets")

    same_source = F.col("source").eqNullSafe(F.col("_source"))
    by_range = W.partitionBy("source").orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    reached = (per_range.withColumn("_before", F.coalesce(F.sum("_words").over(by_range), F.lit(0)))
               .join(targets, same_source)
               .where((F.col("_before") < F.col("_budget")) & (F.col("_before") + F.col("_words") >= F.col("_budget")))
               .select(F.col("_source").alias("_in"), F.col("_range").alias("_cut_range"), "_before", "_budget"))
    by_key = W.partitionBy("source").orderBy("_key").rowsBetween(W.unboundedPreceding, -1)
    inside = (keyed.join(reached, F.col("source").eqNullSafe(F.col("_in")) & (F.col("_range") == F.col("_cut_range")))
              .groupBy("source", "_range", "_key", "_before", "_budget")
              .agg(F.sum("_size").alias("_words"), F.count("*").alias("_rows"))
              .withColumn("_before", F.col("_before") + F.coalesce(F.sum("_words").over(by_key), F.lit(0)))
              .where((F.col("_before") < F.col("_budget")) & (F.col("_before") + F.col("_words") >= F.col("_budget")))
              .select(F.col("source").alias("_in"), F.col("_range").alias("_cut_range"), F.col("_key").alias("_cut_key"),
                      ((F.col("_budget") - F.col("_before")) / F.col("_rows")).cast("long").alias("_cut_words")))
    return stored(targets.join(inside, F.col("_source").eqNullSafe(F.col("_in")), "left").drop("_in", "_budget"), "mix-cuts")


def _taken(keyed: DataFrame, cuts: DataFrame) -> DataFrame:
    at, cut = F.struct("_range", "_key"), F.struct(F.col("_cut_range").alias("_range"), F.col("_cut_key").alias("_key"))
    partial = (F.when(F.col("_cut_range").isNull() | (at > cut), F.lit(0))
               .when(at == cut, F.col("_cut_words")).otherwise(F.col("_size")))
    taken = (F.col("_epochs") * F.col("_size") + partial).cast("long")
    return keyed.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_taken", taken)


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of each document.

    Returns ``doc_id, source, size, source_size, target, taken``: sizes count
    words, ``taken`` counts repeats.  At most one document of a source is taken
    in part, where its budget ends; rows that repeat each other in full share
    that part.  Null texts have size 0 and are never taken; a null source is a
    source of its own.  Equal input gives equal output.
    """
    keyed = stored(_keyed(docs.select("doc_id", "text", "source"), seed).drop("text"), "mix-keys")
    return _taken(keyed, _cut_offs(keyed)).select(
        "doc_id", "source", F.col("_size").alias("size"), "source_size", "target", F.col("_taken").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, whole, repeated as often as the mix takes them.

    A document taken in part is kept if at least half of it is.  Columns are
    those of ``docs``; texts without words are left out.
    """
    columns = docs.columns
    keyed = _keyed(docs, seed)
    cuts = _cut_offs(stored(keyed.select("source", "_size", "_key", "_range"), "mix-keys"))
    copies = F.round(F.col("_taken") / F.greatest(F.col("_size"), F.lit(1))).cast("int")
    return (_taken(keyed, cuts).withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*columns))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source weight and report what is taken of each."""
    return mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken")
