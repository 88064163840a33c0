"""Where sources and curators agree on the terms of labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsmith.operators.merge import split_authors
from termsmith.session import durable

PAIR_BLOCK = 64  # curators of one label whose pairs one row stands for


def consensus_terms(rows: DataFrame, rounds: int = 10) -> DataFrame:
    """One term per label of the distinct ``rows(source, subject_label, object_id, ...)``, by a vote of weighted sources.

    A source votes for the terms of a label in proportion to its rows.  Sources start with
    equal weights; after each round a source weighs as much as the share of its votes that went to the winners,
    on average over its labels.  Ties go to the smallest object id.

    Only labels with several terms can change the winner, so only they are counted again in each round.
    """
    counts = rows.distinct().groupBy("source", "subject_label", "object_id").agg(F.count("*").alias("n"))
    totals = counts.groupBy("source", "subject_label").agg(F.sum("n").alias("total"))
    shares = durable(counts.join(totals, ["source", "subject_label"]).select("source", "subject_label", "object_id", (F.col("n") / F.col("total")).alias("share")))
    labels = shares.groupBy("subject_label").agg(F.countDistinct("source").alias("n_sources"), F.countDistinct("object_id").alias("n_objects"))
    shares = durable(shares.join(labels, "subject_label"))
    open_labels = durable(shares.where("n_objects > 1"))
    per_source = shares.groupBy("source").agg(F.countDistinct("subject_label").alias("n"), F.sum(F.when(F.col("n_objects") == 1, F.col("share"))).alias("settled"))
    sources = {r.source: (r.n, r.settled or 0.0) for r in per_source.collect()}  # one row per source
    weights = dict.fromkeys(sources, 1.0)

    def winners(votes: DataFrame) -> DataFrame:
        table = votes.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        support = votes.join(F.broadcast(table), "source").groupBy("subject_label", "object_id", "n_sources", "n_objects").agg(
            F.round(F.sum(F.col("weight") * F.col("share")), 9).alias("support")
        )
        best = F.min(F.struct((-F.col("support")).alias("against"), "object_id", "support")).alias("best")
        return support.groupBy("subject_label", "n_sources", "n_objects").agg(best).select("subject_label", "best.object_id", "best.support", "n_sources", "n_objects")

    if not sources:
        return shares.select("subject_label", "object_id", F.col("share").alias("support"), "n_sources", "n_objects")
    for _ in range(rounds - 1):
        won = open_labels.join(winners(open_labels).select("subject_label", "object_id"), ["subject_label", "object_id"])
        gained = {r.source: r.won for r in won.groupBy("source").agg(F.sum("share").alias("won")).collect()}
        weights = {s: (settled + gained.get(s, 0.0)) / n for s, (n, settled) in sources.items()}
    return winners(shares)


def curator_agreement(mappings: DataFrame) -> DataFrame:
    """How often each pair of curators gave common labels the same term, within one mapping set and across sets.

    Labels for which the same curators agree and differ in the same way are counted as one pattern.
    The curators of a pattern are dealt into blocks, and pairs arise between two blocks at a time, so a label with
    thousands of curators is spread over many tasks.
    """
    credited = mappings.select("subject_label", "mapping_set", "object_id", F.explode(split_authors(F.col("author_label"))).alias("author"))
    # What the terms are does not matter, only which are the same: they are numbered within the label.
    numbered = credited.withColumn("id", F.dense_rank().over(Window.partitionBy("subject_label").orderBy("object_id")))
    terms = numbered.groupBy("subject_label", "author", "mapping_set").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    label = terms.groupBy("subject_label").agg(F.array_sort(F.collect_list(F.struct("author", "mapping_set", "ids"))).alias("members"))
    patterns = label.where(F.size("members") > 1).groupBy("members").agg(F.count("*").alias("n"))

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("members") - 1) / PAIR_BLOCK).cast("int")),
        lambda i: F.struct(i.alias("block"), F.slice("members", i * PAIR_BLOCK + 1, PAIR_BLOCK).alias("part")),
    )
    cut = durable(patterns.select(F.monotonically_increasing_id().alias("pattern"), "n", blocks.alias("blocks")))
    left = cut.select("pattern", "n", F.size("blocks").alias("count"), F.inline("blocks"))
    left = left.select("pattern", "n", F.col("part").alias("a"), F.explode(F.sequence(F.col("block"), F.col("count") - 1)).alias("block"), F.col("block").alias("own"))
    right = cut.select("pattern", F.inline("blocks")).withColumnRenamed("part", "b")
    pairs = left.join(right, ["pattern", "block"]).select("n", "a", "b", (F.col("own") == F.col("block")).alias("one_block"))
    each = pairs.select("n", "b", "one_block", F.explode("a").alias("x")).select("n", "x", "one_block", F.explode("b").alias("y"))
    # Within one block every pair comes up twice.
    each = each.where("x.author <> y.author AND (NOT one_block OR x.author < y.author)")
    same, within = F.arrays_overlap("x.ids", "y.ids"), F.col("x.mapping_set") == F.col("y.mapping_set")
    kinds = {"n_same_within": same & within, "n_different_within": ~same & within, "n_same_across": same & ~within, "n_different_across": ~same & ~within}
    return each.groupBy(F.least("x.author", "y.author").alias("author_a"), F.greatest("x.author", "y.author").alias("author_b")).agg(
        *(F.sum(F.when(kind, F.col("n")).otherwise(0)).alias(name) for name, kind in kinds.items())
    )
