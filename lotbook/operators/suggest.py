"""Instruments suggested for companies that no code resolves, by likeness of names.

Names are compared by their runs of three characters.  Two names that share a given
part of their runs also share one of the rarest runs of both, so only names with such
a run in common are compared at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions import slug

MIN_SCORE = 0.3
SUGGESTIONS = 3


def character_runs(name: Column) -> Column:
    """Distinct runs of three characters of a slug with ``_`` on both sides."""
    text = F.concat(F.lit("_"), name, F.lit("_"))
    places = F.when(F.length(text) > 2, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(3))))


def _rarest(names: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """Each name with its ``runs``, the rarest first, and as ``first`` those of which any likeness of ``least`` needs one."""
    runs = names.select("name", F.explode("runs").alias("run")).join(counts, "run")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("n", "run"))), lambda r: r["run"])
    needed = F.ceil(F.size("runs") * F.lit(least) - 1e-9)
    first = F.slice("runs", F.lit(1), F.greatest(F.size("runs") - needed + 1, F.lit(0)).cast("int"))
    return runs.groupBy("name").agg(ordered.alias("runs")).withColumn("first", first)


def near_pairs(wanted: DataFrame, offered: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """Pairs of names that may be alike by ``least``, with the runs of both.

    A pair meets at every rare run that both have and is kept at the first of
    them, so that no task has to remember which pairs it has seen.
    """
    near = _rarest(offered, counts, least).select(*[F.col(c).alias("other_" + c) for c in ("name", "runs", "first")],
                                                  F.explode("first").alias("run"))
    # Names are few bytes but meet very often, so runs are dealt to a fixed number of tasks, not by size.
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = _rarest(wanted, counts, least).withColumn("run", F.explode("first")).repartition(tasks, "run")
    met = own.join(near, "run")
    return met.filter(F.array_intersect("first", "other_first")[0] == F.col("run")).select(
        "name", F.col("other_name").alias("other"), "runs", "other_runs")


def suggest_symbols(unresolved: DataFrame, master: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The best instruments for each company name of ``unresolved`` fills.

    A score is the share of character runs that two names have in common.  A
    name without any instrument of ``min_score`` or more has one row without symbol.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    fills = (unresolved.filter(F.col("company").isNotNull()).groupBy(slug("company").alias("name"))
             .agg(F.count(F.lit(1)).alias("fills")))
    listed = master.filter("symbol is not null and scrip_name is not null").select(
        "symbol", slug("scrip_name").alias("name")).distinct()
    wanted = fills.select("name", character_runs(F.col("name")).alias("runs"))
    offered = listed.select("name").distinct().withColumn("runs", character_runs(F.col("name")))
    counts = (wanted.select("runs").union(offered.select("runs")).select(F.explode("runs").alias("run"))
              .groupBy("run").agg(F.count(F.lit(1)).alias("n")))
    both = near_pairs(wanted, offered, counts, min_score)
    common = F.size(F.array_intersect("runs", "other_runs"))
    scored = both.withColumn("score", common / (F.size("runs") + F.size("other_runs") - common))
    best = (scored.filter(F.col("score") >= min_score)
            .join(listed.withColumnRenamed("name", "other"), "other")
            .groupBy("name", "symbol").agg(F.max("score").alias("score")))
    order = Window.partitionBy("name").orderBy(F.desc("score"), "symbol")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SUGGESTIONS)
    return fills.join(ranked, "name", "left").select(
        "name", F.coalesce("rank", F.lit(1)).alias("rank"), "symbol", "score", "fills")
