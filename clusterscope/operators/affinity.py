"""Tables that the same queries scan together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORKTABLE = "Internal Worktable"


def table_affinity(scans: DataFrame) -> DataFrame:
    """For each two tables that a query scans together: how many queries scan both and either, and
    ``lift``, how much more often that is than by chance.

    Queries are first reduced to their sets of tables, and equal sets to one with a weight. Pairs are formed
    within sets, so a report that runs a million times costs as much as one that runs once.
    """
    name = F.rtrim("perm_table_name")
    sets = (scans.where(name != WORKTABLE).groupBy("cluster", "query").agg(F.array_sort(F.collect_set(name)).alias("tables"))
            .groupBy("cluster", "tables").agg(F.count(F.lit(1)).alias("weight")))
    queries = sets.groupBy("cluster").agg(F.sum("weight").alias("n"))
    each = sets.select("cluster", F.explode("tables").alias("table"), "weight").groupBy("cluster", "table").agg(
        F.sum("weight").alias("queries"))
    pairs = F.flatten(F.transform("tables", lambda a, i: F.transform(
        F.slice("tables", i + 2, F.size("tables")), lambda b: F.struct(a.alias("table_a"), b.alias("table_b")))))
    both = (sets.select("cluster", F.explode(pairs).alias("pair"), "weight")
            .groupBy("cluster", "pair.table_a", "pair.table_b").agg(F.sum("weight").alias("queries_both")))
    for side in ("a", "b"):
        both = both.join(each.select("cluster", F.col("table").alias(f"table_{side}"),
                                     F.col("queries").alias(f"queries_{side}")), ["cluster", f"table_{side}"])
    lift = F.col("queries_both").cast("double") * F.col("n") / (F.col("queries_a").cast("double") * F.col("queries_b"))
    return both.join(queries, "cluster").select("cluster", "table_a", "table_b", "queries_both", "queries_a", "queries_b",
                                                lift.alias("lift"))
