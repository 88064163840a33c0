"""Compressing term URIs to CURIEs with a prefix registry.

The registry maps URI prefixes to CURIE prefixes.  A URI resolves through the
longest registry ``uri_prefix`` that is a proper leading part of it.  Instead
of a ``startswith`` theta join (a nested loop), that leading part is looked up
among the registry's prefixes of each length, and names the one registry row to join.
The registry is broadcast, so rows resolve where they are: they are never shuffled
by URI, and a URI that stands in many rows costs no task more than others.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termsmith.session import broadcast_if_small


def registry(prefixes: DataFrame) -> DataFrame:
    """The registry without its copied rows."""
    return prefixes.select("prefix", "preferred_prefix", "uri_prefix", "is_canonical").distinct()


def _longest_prefix(uri: Column, known: list[str]) -> Column:
    """The longest of the ``known`` URI prefixes that is a proper leading part of ``uri``, or null."""
    by_length = defaultdict(list)
    for prefix in known:
        by_length[len(prefix)].append(prefix)
    heads = [(n, F.substring(uri, 1, n)) for n in sorted(by_length, reverse=True)]
    return F.coalesce(F.lit(None).cast("string"), *[F.when((F.length(uri) > n) & head.isin(by_length[n]), head) for n, head in heads])


def resolve_uris(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``rows(semantic_tag, ...)`` with object_id, curie_prefix and uri_prefix; nulls when unresolved."""
    # Of several rows for one URI prefix, the canonical one counts, then the one with the smallest prefix name.
    best = F.min(F.struct(~F.col("is_canonical"), "prefix", "preferred_prefix")).alias("best")
    reg = registry(prefixes).groupBy("uri_prefix").agg(best)
    reg = reg.select("uri_prefix", F.coalesce("best.preferred_prefix", "best.prefix").alias("curie_prefix"))
    known = [r.uri_prefix for r in reg.select("uri_prefix").collect()]
    found = rows.withColumn("uri_prefix", _longest_prefix(F.col("semantic_tag"), known)).join(broadcast_if_small(reg), "uri_prefix", "left")
    local_name = F.expr("substring(semantic_tag, length(uri_prefix) + 1)")
    object_id = F.when(F.col("uri_prefix").isNotNull(), F.concat("curie_prefix", F.lit(":"), local_name))
    return found.select(*rows.columns, object_id.alias("object_id"), "curie_prefix", "uri_prefix")


def attach_object_ids(parsed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Rows whose URI resolves, with object_id (and the stem it resolved through)."""
    return resolve_uris(parsed, prefixes).where(F.col("object_id").isNotNull())


def unresolved_rows(parsed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Parsed rows whose URI does not resolve, repeats kept."""
    return resolve_uris(parsed, prefixes).where(F.col("object_id").isNull()).select(parsed.columns)


def unresolved_summary(unresolved: DataFrame) -> DataFrame:
    return unresolved.groupBy("source").agg(
        F.count(F.lit(1)).alias("unresolved_rows"), F.countDistinct("semantic_tag").alias("distinct_uris")
    )


def unresolved_examples(unresolved: DataFrame, k: int = 5) -> DataFrame:
    """The k smallest distinct unresolved URIs per source, ranked 1..k.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a source with many unresolved URIs sends only k per partition.
    """
    distinct = unresolved.select("source", "semantic_tag").distinct()
    w = Window.partitionBy("source").orderBy("semantic_tag")
    return (
        distinct.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("source", F.col("rank").cast("int").alias("rank"), "semantic_tag")
    )


def observed_expansions(resolved_rows: DataFrame) -> DataFrame:
    """Per source and CURIE prefix, the smallest URI stem seen and the distinct URIs.

    A URI has one stem, so the URIs are counted by stem first, which leaves few rows to compare as text.
    """
    uris = resolved_rows.select("source", "curie_prefix", "uri_prefix", "semantic_tag").distinct()
    stems = uris.groupBy("source", "curie_prefix", "uri_prefix").agg(F.count("*").alias("n"))
    return stems.groupBy("source", "curie_prefix").agg(F.min("uri_prefix").alias("expansion"), F.sum("n").alias("n_uris"))


def uri_stem(tag):
    """Longest leading part ending with '/', '#' or '_'; the whole tag when none."""
    stem = F.regexp_extract(tag, r"(?s)\A(.*[/#_])", 1)
    return F.when(stem == "", tag).otherwise(stem)
