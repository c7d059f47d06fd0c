"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its expected share of the output to its
weight. A document's number of copies is drawn from the Poisson distribution with that mean, by
inverting the distribution at a uniform number hashed from its id and text, so the same input and
seed give the same output. The copies are then shuffled globally: a hash of id, text and copy
number deals them to partitions and orders them there.

Defined cases: rows without a source form a source of their own; a source that the weights
don't name, or with a weight of zero or NULL, is left out; rows that repeat both doc_id and text get
equal numbers of copies; rows without a doc_id are told apart by their texts; columns with any
other name are passed through unread.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterscope.plans.storage import job_dir, materialize

MAX_MEAN = 256.0


def even_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """(source, weight): each source's row count to a power below 1, which lifts small ones."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def _rates(docs: DataFrame, weights: DataFrame, total: int | None, folder: str) -> DataFrame:
    """(source, draws, chances): the Poisson distribution function of each source as a list.
    A mean above ``MAX_MEAN`` becomes the sum of several ``draws`` with equal means."""
    sizes = materialize(docs.groupBy("source").agg(F.count("*").alias("n_rows")), os.path.join(folder, "sizes"))
    named = (weights.where(F.col("weight") > 0).groupBy(F.col("source").alias("name"))
             .agg(F.sum("weight").cast("double").alias("weight")))
    known = materialize(sizes.join(named, F.col("source").eqNullSafe(F.col("name"))), os.path.join(folder, "known"))
    whole = known.agg(F.sum("weight")).first()[0] or 1.0
    rows = total if total is not None else sizes.agg(F.sum("n_rows")).first()[0] or 0
    mean = F.col("weight") / whole * rows / F.col("n_rows")
    means = (known.select("source", mean.alias("mean"))
             .withColumn("draws", F.ceil(F.col("mean") / MAX_MEAN).cast("int"))
             .withColumn("mean", F.col("mean") / F.col("draws")))
    terms = means.withColumn("k", F.explode(F.sequence(
        F.lit(0), F.ceil(F.col("mean") + 12 * F.sqrt("mean") + 30).cast("int"))))
    before = Window.partitionBy("source").orderBy("k")
    chance = F.exp(F.col("k") * F.log("mean") - F.col("mean") - F.col("log_factorial"))
    return (terms.withColumn("log_factorial", F.sum(F.log(F.greatest("k", F.lit(1)))).over(before))
            .withColumn("chance", F.sum(chance).over(before))
            .groupBy("source").agg(F.first("draws").alias("draws"),
                                   F.sort_array(F.collect_list("chance")).alias("chances")))


def mix_sources(docs: DataFrame, weights: DataFrame, total: int | None = None, seed: int = 0,
                copy_column: str | None = None) -> DataFrame:
    """``docs`` with each row repeated as its source's weight asks, in random order.
    ``weights`` has source and weight, in any unit; ``total`` is the expected number of rows (that
    of ``docs`` if not given). ``copy_column`` names a column for the copy's number, from 1; it
    takes the place of a column of that name."""
    # Read back as a table of known size, so Spark broadcasts it only if it is small.
    folder = job_dir(docs.sparkSession, "mixing")
    rates = materialize(_rates(docs, weights, total, folder).withColumnRenamed("source", "name"),
                        os.path.join(folder, "rates"))
    row = docs.select(F.struct("*").alias("row"))

    def copies(found, at):
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), at, "row.doc_id", "row.text"), 11) / float(1 << 53)
        return found + F.size(F.filter("chances", lambda c: c <= uniform))

    counted = (row.join(rates, F.col("row.source").eqNullSafe(F.col("name")))
               .withColumn("n", F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), copies)))
    repeated = (counted.where("n > 0")
                .select("row", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
                .withColumn("place", F.xxhash64(F.lit(seed), F.lit("place"), "row.doc_id", "row.text", "copy")))
    mixed = repeated.repartition("place").sortWithinPartitions("place")
    fields = [F.col("row")[c].alias(c) for c in docs.columns if c != copy_column]
    return mixed.select(*fields, *([F.col("copy").alias(copy_column)] if copy_column else []))
