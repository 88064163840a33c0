"""Curator-facing reports over parsed rows and merged mappings.

Each report is a DataFrame transformation.  Aggregates are partial before the
shuffle; list-valued outputs collect only distinct values of bounded domains
(sets, categories, the URI forms of one term, ...).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termsmith.functions.dates import is_iso_date, parse_date, per_source
from termsmith.functions.hashing import sha1_bucket
from termsmith.functions.text import clean_cell, fold_label, value_shape
from termsmith.operators.merge import split_authors
from termsmith.operators.parse import tag_pieces
from termsmith.operators.resolve import uri_stem


def curie_prefix_of(object_id: Column) -> Column:
    """The part of a CURIE before its first ':'."""
    return F.substring_index(object_id, ":", 1)


def iso_date(c: Column) -> Column:
    return F.when(is_iso_date(c), F.try_to_date(c, "yyyy-MM-dd"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def sorted_set(c: Column) -> Column:
    return F.array_sort(F.collect_set(c))


# ---------------------------------------------------------------------------
# label and term conflicts


def label_term_conflicts(mappings: DataFrame) -> DataFrame:
    pairs = mappings.select("mapping_set", "subject_label", "object_id").distinct()
    return (
        pairs.groupBy("mapping_set", "subject_label")
        .agg(F.count(F.lit(1)).alias("n_objects"), sorted_set("object_id").alias("object_ids"))
        .where(F.col("n_objects") >= 2)
    )


def cross_source_agreement(mappings: DataFrame) -> DataFrame:
    return (
        mappings.groupBy("subject_label")
        .agg(
            F.countDistinct("mapping_set").alias("n_sets"),
            F.countDistinct("object_id").alias("n_objects"),
            sorted_set("mapping_set").alias("sets"),
        )
        .where(F.col("n_sets") >= 2)
        .select("subject_label", "n_sets", "n_objects", (F.col("n_objects") == 1).alias("agree"), "sets")
    )


def label_category_conflicts(standard_mappings: DataFrame) -> DataFrame:
    return (
        standard_mappings.groupBy("mapping_set", "subject_label", "object_id")
        .agg(F.countDistinct("subject_category").alias("n_categories"), sorted_set("subject_category").alias("categories"))
        .where(F.col("n_categories") >= 2)
    )


def term_label_disagreements(custom_mappings: DataFrame) -> DataFrame:
    return (
        custom_mappings.groupBy("mapping_set", "object_id")
        .agg(F.countDistinct("object_label").alias("n_labels"), sorted_set("object_label").alias("object_labels"))
        .where(F.col("n_labels") >= 2)
    )


def near_duplicate_labels(mappings: DataFrame) -> DataFrame:
    """Labels that fold alike (case-folded, letters and digits only) but differ exactly."""
    triples = mappings.select("subject_label", "object_id", "mapping_set").distinct()
    labels = triples.select("subject_label").distinct().withColumn("folded", fold_label("subject_label"))
    folded = triples.join(labels, "subject_label")
    return (
        folded.where(F.col("folded") != "")
        .groupBy("folded")
        .agg(
            F.countDistinct("subject_label").alias("n_labels"),
            sorted_set("subject_label").alias("labels"),
            F.countDistinct("object_id").alias("n_objects"),
            F.countDistinct("mapping_set").alias("n_sets"),
        )
        .where(F.col("n_labels") >= 2)
        .select("folded", "n_labels", "labels", "n_objects", "n_sets")
    )


def top_terms_by_label_count(mappings: DataFrame, k: int = 20) -> DataFrame:
    per_term = mappings.groupBy("object_id").agg(
        F.countDistinct("subject_label").alias("n_labels"), F.countDistinct("mapping_set").alias("n_sets")
    )
    top = per_term.orderBy(F.col("n_labels").desc(), F.col("object_id")).limit(k)
    w = Window.orderBy(F.col("n_labels").desc(), F.col("object_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "object_id", "n_labels", "n_sets")


# ---------------------------------------------------------------------------
# curators and dates


def author_contributions(standard_mappings: DataFrame) -> DataFrame:
    names = standard_mappings.select(
        "mapping_set", "mapping_date", F.explode(F.array_distinct(split_authors(F.col("author_label")))).alias("author")
    )
    return names.groupBy("mapping_set", "author").agg(
        F.count(F.lit(1)).alias("n_mappings"), F.min(iso_date(F.col("mapping_date"))).alias("first_date")
    )


def curation_timeline(standard_mappings: DataFrame) -> DataFrame:
    d = F.coalesce(F.col("mapping_date"), F.lit(""))
    kind = F.when(d == "", "none").when(is_iso_date(d), "dated").otherwise("raw")
    month = F.when(is_iso_date(d), F.trunc(F.try_to_date(d, "yyyy-MM-dd"), "month"))
    return (
        standard_mappings.select("mapping_set", kind.alias("kind"), month.alias("month"))
        .groupBy("mapping_set", "kind", "month")
        .agg(F.count(F.lit(1)).alias("n_mappings"))
    )


def mapping_set_stats(mappings: DataFrame) -> DataFrame:
    d = F.coalesce(F.col("mapping_date"), F.lit(""))
    base = mappings.groupBy("mapping_set").agg(
        F.count(F.lit(1)).alias("n_mappings"),
        F.countDistinct("subject_label").alias("n_labels"),
        F.countDistinct("object_id").alias("n_objects"),
        F.count_if(F.coalesce(F.col("author_label"), F.lit("")) == "").alias("n_no_author"),
        F.count_if(d == "").alias("n_no_date"),
        F.count_if((d != "") & ~is_iso_date(d)).alias("n_raw_dates"),
        F.min(iso_date(d)).alias("min_date"),
        F.max(iso_date(d)).alias("max_date"),
    )
    authors = (
        mappings.select("mapping_set", F.explode(split_authors(F.col("author_label"))).alias("author"))
        .groupBy("mapping_set")
        .agg(F.countDistinct("author").alias("n_authors"))
    )
    return base.join(authors, "mapping_set", "left").select(
        "mapping_set",
        "n_mappings",
        "n_labels",
        "n_objects",
        F.coalesce(F.col("n_authors"), F.lit(0)).alias("n_authors"),
        "n_no_author",
        "n_no_date",
        "n_raw_dates",
        "min_date",
        "max_date",
    )


def consolidated_mappings(mappings: DataFrame) -> DataFrame:
    names = mappings.select(
        "subject_label",
        "object_id",
        "mapping_set",
        "subject_category",
        "mapping_date",
        F.explode_outer(split_authors(F.col("author_label"))).alias("author"),
    )
    return names.groupBy("subject_label", "object_id").agg(
        sorted_set("mapping_set").alias("sets"),
        F.countDistinct("mapping_set").alias("n_sets"),
        F.array_join(sorted_set("author"), ";").alias("author_label"),
        F.min(iso_date(F.col("mapping_date"))).alias("first_date"),
        sorted_set(F.nullif(F.col("subject_category"), F.lit(""))).alias("categories"),
    )


def date_shape_profile(curations: DataFrame, formats: dict[str, str | None]) -> DataFrame:
    """Shapes of trimmed raw dates per source and whether they parse by its format."""
    raw = curations.select("source", clean_cell("ANNOTATION_DATE").alias("raw"))
    ok = per_source(F.col("source"), formats, lambda fmt: parse_date(F.col("raw"), fmt).isNotNull())
    has_format = F.col("source").isin(sorted(n for n, f in formats.items() if f))
    ok = F.lit(False) if ok is None else F.coalesce(ok.otherwise(F.lit(False)), F.lit(False))
    profiled = raw.select("source", "raw", value_shape(F.col("raw")).alias("shape"), ok.alias("ok"), has_format.alias("fmt"))
    agg = profiled.groupBy("source", "shape").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("raw").alias("n_values"),
        F.count_if("ok").alias("n_ok"),
        F.max(F.col("fmt").cast("int")).alias("has_format"),
    )
    parses = (
        F.when(F.col("has_format") == 0, "no_format")
        .when(F.col("n_ok") == F.col("n_rows"), "all")
        .when(F.col("n_ok") == 0, "none")
        .otherwise("some")
    )
    return agg.select("source", "shape", "n_rows", "n_values", parses.alias("parses"))


# ---------------------------------------------------------------------------
# rows and categories


def category_prefix_matrix(standard_mappings: DataFrame) -> DataFrame:
    return (
        standard_mappings.select(
            F.col("subject_category").alias("category"), curie_prefix_of(F.col("object_id")).alias("prefix"), "mapping_set"
        )
        .groupBy("category", "prefix")
        .agg(F.count(F.lit(1)).alias("n_mappings"), F.countDistinct("mapping_set").alias("n_sets"))
    )


def prefix_usage_by_set(mappings: DataFrame) -> DataFrame:
    per = (
        mappings.select("mapping_set", curie_prefix_of(F.col("object_id")).alias("prefix"), "subject_label")
        .groupBy("mapping_set", "prefix")
        .agg(F.count(F.lit(1)).alias("n_mappings"), F.countDistinct("subject_label").alias("n_labels"))
    )
    totals = mappings.groupBy("mapping_set").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(totals, "mapping_set").select(
        "mapping_set", "prefix", "n_mappings", "n_labels", (F.col("n_mappings") / F.col("_total")).alias("share")
    )


def duplicate_raw_rows(curations: DataFrame) -> DataFrame:
    """Exact repeats and re-fetched copies per source, values as stored (null equals null)."""
    content = [c for c in curations.columns if c != "fetched_at"]
    per_content = curations.groupBy(*content).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("fetched_at").alias("fetches")
    )
    return per_content.groupBy("source").agg(
        F.sum("rows").alias("n_rows"), F.sum("fetches").alias("n_distinct"), F.count(F.lit(1)).alias("n_content")
    ).select(
        "source",
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
        "n_content",
        (F.col("n_distinct") - F.col("n_content")).alias("n_refetched"),
    )


# The same counts in SQL over the raw table (DuckDB dialect), used to check the plan above.
DUPLICATE_RAW_ROWS_SQL = """
WITH r AS (SELECT source, count(*) AS n FROM curations GROUP BY source),
     d AS (SELECT source, count(*) AS n FROM (SELECT DISTINCT * FROM curations) GROUP BY source),
     c AS (SELECT source, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM curations) GROUP BY source)
SELECT r.source, r.n AS n_rows, d.n AS n_distinct, r.n - d.n AS n_repeats,
       c.n AS n_content, d.n - c.n AS n_refetched
FROM r JOIN d ON r.source = d.source JOIN c ON r.source = c.source
"""


def multi_tag_annotations(kept_rows: DataFrame) -> DataFrame:
    n = F.size(tag_pieces(F.col("semantic_tag")))
    return (
        kept_rows.select("source", n.alias("pieces"))
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("pieces") >= 2).alias("n_multi"),
            F.count_if(F.col("pieces") == 0).alias("n_none"),
            F.max("pieces").cast("int").alias("max_pieces"),
        )
        .withColumn("share_multi", F.col("n_multi") / F.col("n_rows"))
    )


def study_annotation_counts(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("study") != "").groupBy("source", "study").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("subject_label").alias("n_labels"),
        F.countDistinct("object_id").alias("n_objects"),
        F.count_if(F.col("object_id").isNull()).alias("n_unresolved"),
        F.countDistinct(F.nullif(F.col("bioentity"), F.lit(""))).alias("n_bioentities"),
    )


def overlong_labels(mappings: DataFrame, max_length: int = 255) -> DataFrame:
    n = F.char_length("subject_label")
    return mappings.where(n > max_length).select(
        "mapping_set",
        "subject_label",
        "subject_category",
        "object_label",
        "object_id",
        n.cast("int").alias("length"),
        F.substring("subject_label", 1, 60).alias("prefix_text"),
    )


def mapping_evidence_counts(resolved_standard: DataFrame) -> DataFrame:
    return resolved_standard.groupBy(
        F.col("source").alias("mapping_set"), "subject_label", "subject_category", "object_id"
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.nullif(F.col("study"), F.lit(""))).alias("n_studies"),
        F.countDistinct(F.nullif(F.col("bioentity"), F.lit(""))).alias("n_bioentities"),
        F.countDistinct(F.nullif(F.col("author_label"), F.lit(""))).alias("n_authors"),
        F.countDistinct("semantic_tag").alias("n_uris"),
    )


def mapping_first_seen(resolved_standard: DataFrame) -> DataFrame:
    return (
        resolved_standard.groupBy(F.col("source").alias("mapping_set"), "subject_label", "subject_category", "object_id")
        .agg(F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("n_rows"))
        .select(
            "mapping_set",
            "subject_label",
            "subject_category",
            "object_id",
            "first_fetched_at",
            utc_day(F.col("first_fetched_at")).alias("first_day"),
            "n_rows",
        )
    )


# ---------------------------------------------------------------------------
# unresolved URIs


def unresolved_uri_stems(unresolved: DataFrame) -> DataFrame:
    return (
        unresolved.select("source", "semantic_tag", uri_stem(F.col("semantic_tag")).alias("stem"))
        .groupBy("stem")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("semantic_tag").alias("n_uris"),
            F.countDistinct("source").alias("n_sources"),
            sorted_set("source").alias("sources"),
        )
    )


def uri_form_variants(dictionary: DataFrame) -> DataFrame:
    return (
        dictionary.where(F.col("object_id").isNotNull())
        .groupBy("object_id")
        .agg(F.count(F.lit(1)).alias("n_forms"), sorted_set("semantic_tag").alias("uris"))
        .where(F.col("n_forms") >= 2)
    )


def recover_unresolved_labels(unresolved: DataFrame, mappings: DataFrame) -> DataFrame:
    lost = unresolved.groupBy("source", "subject_label").agg(F.count(F.lit(1)).alias("n_rows"))
    known = mappings.groupBy("subject_label").agg(
        sorted_set("object_id").alias("candidates"), F.countDistinct("mapping_set").alias("n_sets")
    )
    return lost.join(known, "subject_label").select("source", "subject_label", "n_rows", "candidates", "n_sets")


# ---------------------------------------------------------------------------
# sampling and buckets


def hash_buckets(mappings: DataFrame, n: int = 16) -> DataFrame:
    distinct = mappings.select("mapping_set", "subject_label", "object_id").distinct()
    return distinct.withColumn("bucket", sha1_bucket(F.col("subject_label"), F.col("object_id"), n))


def review_sample(mappings: DataFrame, n: int = 100, k: int = 0) -> DataFrame:
    return mappings.where(sha1_bucket(F.col("subject_label"), F.col("object_id"), n) == k)


def set_overlap_pairs(mappings: DataFrame) -> DataFrame:
    """Overlap of every pair of sets in (label, object) pairs.

    Pairs of sets are never formed per mapping: each distinct (label, object)
    is reduced to the sorted list of sets holding it, those lists are counted,
    and set pairs are expanded only from that small table of distinct lists.
    """
    pairs = mappings.select("mapping_set", "subject_label", "object_id").distinct()
    per_set = pairs.groupBy("mapping_set").agg(F.count(F.lit(1)).alias("n"))
    signatures = (
        pairs.groupBy("subject_label", "object_id")
        .agg(sorted_set("mapping_set").alias("sets"))
        .where(F.size("sets") >= 2)
        .groupBy("sets")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    a = F.posexplode("sets").alias("ia", "set_a")
    expanded = signatures.select("sets", "n_shared", a).select(
        "n_shared", "set_a", F.explode(F.slice("sets", F.col("ia") + 2, F.size("sets"))).alias("set_b")
    )
    shared = expanded.groupBy("set_a", "set_b").agg(F.sum("n_shared").alias("n_shared"))
    na = per_set.select(F.col("mapping_set").alias("set_a"), F.col("n").alias("n_a"))
    nb = per_set.select(F.col("mapping_set").alias("set_b"), F.col("n").alias("n_b"))
    out = shared.join(F.broadcast(na), "set_a").join(F.broadcast(nb), "set_b")
    return out.select(
        "set_a",
        "set_b",
        "n_shared",
        "n_a",
        "n_b",
        (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("jaccard"),
    )
