"""Job entry points: each takes a SparkSession and the folder of input tables.

Every job reads the build's tables (``curations``, ``trait_rows``,
``source_specs``, ``prefixes``, ...) from ``<data_dir>/<name>.parquet`` and
returns a DataFrame.  Jobs that publish files write them under a fresh folder
inside the session's shared checkpoint folder unless an output folder is given.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsmith.config import DEFAULT_SET_BASE, PARSED_COLUMNS, PARSED_TRAIT_COLUMNS, SourceSpec
from termsmith.functions.text import clean_cell
from termsmith.operators import (
    agreement,
    annotate,
    graph,
    history,
    onboarding,
    parse,
    quarantine,
    reports,
    resolve,
    similarity,
    sketches,
    suggest,
)
from termsmith.plans import preview, publish, raw_build, release, tables
from termsmith.plans.build import MappingBuild
from termsmith.session import scratch_path
from termsmith.sources import mapping_files, raw_files
from termsmith.sources.tables import Tables
from termsmith.streaming import incremental


def _build(spark: SparkSession, data_dir: str) -> MappingBuild:
    return MappingBuild(Tables(spark, data_dir))


# ---------------------------------------------------------------------------
# parsing


def parse_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-layout annotation rows cleaned to one row per annotation and term URI."""
    return _build(spark, data_dir).annotations.select(PARSED_COLUMNS)


def parse_trait_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custom-layout trait rows through each source's column map, one row per label and URI."""
    return _build(spark, data_dir).traits.select(PARSED_TRAIT_COLUMNS)


def trim_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """curations with nulls as '' and Unicode white space stripped from both ends of every text cell."""
    return parse.trim_cells(Tables(spark, data_dir).curations)


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of distinct labels and term labels with '&' -> their HTML-decoded form."""
    b = _build(spark, data_dir)
    labels = parse.kept_annotation_rows(b.curations).select(F.col("subject_label").alias("value"))
    kept = parse.kept_trait_rows(b.trait_rows, b.layouts)
    if kept is not None:
        labels = labels.unionByName(kept.select(F.col("subject_label").alias("value")))
        labels = labels.unionByName(kept.select(F.col("object_label").alias("value")))
    return parse.entity_dictionary(labels).select("value", "decoded", "changed")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (source, raw date) -> ISO date by the source's date format, else the raw text."""
    b = _build(spark, data_dir)
    return parse.date_dictionary(b.curations, b.specs).select("source", "raw", "iso", "mapping_date")


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed tag cells split into their term URIs with 1-based positions."""
    b = _build(spark, data_dir)
    tags = b.curations.select(clean_cell("SEMANTIC_TAG").alias("tag"))
    traits = parse.trait_layout_rows(b.trait_rows, b.layouts)
    if traits is not None:
        tags = tags.unionByName(traits.select(F.col("semantic_tag").alias("tag")))
    return parse.explode_tags(tags.where(F.col("tag") != "").distinct())


# ---------------------------------------------------------------------------
# resolution


def resolve_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URI dictionary: each distinct parsed URI -> CURIE, prefix and stem, or nulls."""
    return _build(spark, data_dir).uri_dictionary


def unresolved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed standard-layout rows whose URI does not resolve, repeats kept."""
    b = _build(spark, data_dir)
    return resolve.unresolved_rows(b.annotations, b.tables.prefixes).select(PARSED_COLUMNS)


def unresolved_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: parsed rows dropped as unresolved and their distinct URIs."""
    return resolve.unresolved_summary(_build(spark, data_dir).unresolved)


def unresolved_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, the five smallest distinct unresolved URIs."""
    return resolve.unresolved_examples(_build(spark, data_dir).unresolved)


def observed_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and CURIE prefix, the URI stem its data uses."""
    return _build(spark, data_dir).observed_expansions


# ---------------------------------------------------------------------------
# mappings


def convert_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged mappings of every configured source: one row per mapping key."""
    return _build(spark, data_dir).mappings


# ---------------------------------------------------------------------------
# reports over mappings


def label_term_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels one mapping set maps to several different terms."""
    return reports.label_term_conflicts(_build(spark, data_dir).mappings)


def cross_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels mapped by several sets, and whether those sets agree on the term."""
    return reports.cross_source_agreement(_build(spark, data_dir).mappings)


def near_duplicate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels differing only in case, spacing or punctuation, grouped by their folded form."""
    return reports.near_duplicate_labels(_build(spark, data_dir).mappings)


def top_terms_by_label_count(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k terms with the most distinct labels across all sets."""
    return reports.top_terms_by_label_count(_build(spark, data_dir).mappings, k)


def author_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curator and standard set: mappings credited and the earliest ISO date."""
    return reports.author_contributions(_build(spark, data_dir).standard_mappings)


def curation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per standard set and month, mappings first curated then; undated and raw apart."""
    return reports.curation_timeline(_build(spark, data_dir).standard_mappings)


def date_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes of raw dates per source and whether they parse by its date format."""
    b = _build(spark, data_dir)
    return reports.date_shape_profile(b.curations, parse.date_formats(b.specs))


def category_prefix_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject categories against CURIE prefixes over the standard sets."""
    return reports.category_prefix_matrix(_build(spark, data_dir).standard_mappings)


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: raw rows, exact repeats and re-fetched copies."""
    return reports.duplicate_raw_rows(Tables(spark, data_dir).curations)


def term_label_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of a custom-layout set that carry several different object labels."""
    return reports.term_label_disagreements(_build(spark, data_dir).custom_mappings)


def multi_tag_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: how often a kept row carries several term URIs, and at most how many."""
    b = _build(spark, data_dir)
    kept = parse.kept_annotation_rows(b.curations).select("source", "semantic_tag")
    traits = parse.kept_trait_rows(b.trait_rows, b.layouts)
    if traits is not None:
        kept = kept.unionByName(traits.select("source", "semantic_tag"))
    return reports.multi_tag_annotations(kept)


def study_annotation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and study: rows, labels, terms, unresolved rows and bioentities."""
    b = _build(spark, data_dir)
    return reports.study_annotation_counts(resolve.resolve_uris(b.annotations, b.tables.prefixes))


def overlong_labels(spark: SparkSession, data_dir: str, max_length: int = 255) -> DataFrame:
    """Mapped labels longer than max_length code points."""
    return reports.overlong_labels(_build(spark, data_dir).mappings, max_length)


def label_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mappings filed under several subject categories within one standard set."""
    return reports.label_category_conflicts(_build(spark, data_dir).standard_mappings)


def consolidated_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sets combined: one row per label and term with sets, curators and first date."""
    return reports.consolidated_mappings(_build(spark, data_dir).mappings)


def set_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every pair of sets in label-to-term pairs."""
    return reports.set_overlap_pairs(_build(spark, data_dir).mappings)


def recover_unresolved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that labels lost to unresolved URIs map to in any built set."""
    b = _build(spark, data_dir)
    return reports.recover_unresolved_labels(b.unresolved, b.mappings)


def mapping_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per standard mapping: first download it appeared in and its supporting rows."""
    b = _build(spark, data_dir)
    names = [s.name for s in b.standard_specs if s.name not in b.failed_sources]
    parsed = parse.parse_annotations(b.curations, b.specs, keep=("fetched_at",)).where(F.col("source").isin(names))
    return reports.mapping_first_seen(resolve.attach_object_ids(parsed, b.tables.prefixes))


def mapping_set_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per set: size, distinct labels, terms and curators, missing authors or dates, date range."""
    return reports.mapping_set_stats(_build(spark, data_dir).mappings)


def review_sample(spark: SparkSession, data_dir: str, n: int = 100, k: int = 0) -> DataFrame:
    """The mappings whose hash bucket modulo n equals k: a reproducible review sample."""
    return reports.review_sample(_build(spark, data_dir).mappings, n, k)


def mapping_evidence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per standard mapping: supporting rows, studies, bioentities, curators and URIs."""
    return reports.mapping_evidence_counts(_build(spark, data_dir).resolved_annotations)


def hash_bucket(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Each mapping's stable shard bucket from its label and object id."""
    return reports.hash_buckets(_build(spark, data_dir).mappings, n)


def prefix_usage_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per set and CURIE prefix: mappings, distinct labels and share of the set."""
    return reports.prefix_usage_by_set(_build(spark, data_dir).mappings)


def unresolved_uri_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved URIs grouped by stem, to see which registry entries would help most."""
    return reports.unresolved_uri_stems(_build(spark, data_dir).unresolved)


def uri_form_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object ids reached from more than one URI form."""
    return reports.uri_form_variants(_build(spark, data_dir).uri_dictionary)


# ---------------------------------------------------------------------------
# publishing


def _first_source(b: MappingBuild, split: bool) -> str:
    for s in b.specs:
        if bool(s.split) == split and s.name not in b.failed_sources:
            return s.name
    raise ValueError(f"no configured source with split={split}")


def _output_root(spark: SparkSession, out_root: str | None) -> str:
    return out_root or scratch_path(spark, "release")


def build_source_mapping_set(
    spark: SparkSession, data_dir: str, source: str | None = None, base: str = DEFAULT_SET_BASE, out_root: str | None = None
) -> DataFrame:
    """Build one unsplit source's set: sorted rows written as SOURCE.sssom.tsv with its header."""
    b = _build(spark, data_dir)
    source = source or _first_source(b, split=False)
    rel = release.build_release(b.for_source(source), f"{_output_root(spark, out_root)}/mappings", base, sources=[source])
    return rel.rows


def build_sharded_mapping_set(
    spark: SparkSession, data_dir: str, source: str | None = None, base: str = DEFAULT_SET_BASE, out_root: str | None = None
) -> DataFrame:
    """Build a split source's set as hash-bucketed shard files, each with its own header."""
    b = _build(spark, data_dir)
    source = source or _first_source(b, split=True)
    rel = release.build_release(b.for_source(source), f"{_output_root(spark, out_root)}/mappings", base, sources=[source])
    return rel.rows


def build_all_mapping_sets(
    spark: SparkSession,
    data_dir: str,
    base: str = DEFAULT_SET_BASE,
    out_root: str | None = None,
    registry_fields: dict[str, str] | None = None,
) -> DataFrame:
    """Daily rebuild: every source's files, a status table, then the registry manifest."""
    b = _build(spark, data_dir)
    return _release_all(b, base, _output_root(spark, out_root), registry_fields, release.input_counts(b))


def _release_all(b: MappingBuild, base, root, registry_fields, counts, file_presence=None) -> DataFrame:
    spark = b.spark
    rel = release.build_release(b, f"{root}/mappings", base, file_presence=file_presence)
    status = release.run_status(b, rel, counts)
    status.orderBy("source_pos").drop("source_pos").coalesce(1).write.mode("overwrite").parquet(f"{root}/status")
    listing = b.tables.output_listing.select("path")
    written = spark.createDataFrame([(f"mappings/{f}",) for f in rel.files], "path string")
    on_disk = listing.unionByName(written).distinct()
    refs = publish.manifest_references(on_disk, b.specs, base)
    fields = registry_fields or publish.default_registry_fields(base)
    ordered = [r.asDict() for r in refs.orderBy("position").collect()]
    publish.write_small_text(spark, f"{root}/mappings.yml", publish.manifest_text(fields, ordered))
    return rel.rows


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of a full build per configured source: status, parsed rows, mappings, files."""
    b = _build(spark, data_dir)
    rel = release.file_release(b)
    return release.run_status(b, rel, release.input_counts(b)).drop("source_pos")


def publish_registry_manifest(spark: SparkSession, data_dir: str, base: str = DEFAULT_SET_BASE) -> DataFrame:
    """The set references of the files listed in the output folder, per configured source."""
    t = Tables(spark, data_dir)
    return publish.manifest_references(t.output_listing.select("path"), t.specs, base)


def curie_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each output file's prefix map: prefixes its rows use, with their URI expansion."""
    b = _build(spark, data_dir)
    rel = release.file_release(b)
    return publish.curie_maps(rel.rows, b.observed_expansions, b.tables.prefixes)


def render_set_headers(spark: SparkSession, data_dir: str, base: str = DEFAULT_SET_BASE) -> DataFrame:
    """The commented YAML metadata lines at the top of every mapping set file."""
    b = _build(spark, data_dir)
    rel = release.file_release(b)
    return release.header_lines(b, rel.rows, rel.layouts, base).select(
        "file", F.col("line_no").cast("int").alias("line_no"), "line"
    )


def render_tsv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tab-separated body lines of every mapping set file, in file order."""
    b = _build(spark, data_dir)
    rel = release.build_release(b, None)
    return publish.body_lines(rel.rows, rel.layouts)


def expand_object_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's distinct object ids expanded back to URIs with the file's own prefix map."""
    b = _build(spark, data_dir)
    rel = release.file_release(b)
    cmap = publish.curie_maps(rel.rows, b.observed_expansions, b.tables.prefixes).where(F.col("expansion").isNotNull())
    ids = rel.rows.select("file", "object_id").distinct().withColumn("prefix", reports.curie_prefix_of(F.col("object_id")))
    j = ids.join(cmap.select("file", "prefix", "expansion"), ["file", "prefix"], "left")
    uri = F.when(
        F.col("expansion").isNotNull(),
        F.concat(F.col("expansion"), F.expr("substring(object_id, length(prefix) + 2)")),
    )
    return j.select("file", "object_id", uri.alias("object_uri"))


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each split source's mappings over its shard numbers, empty shards included."""
    b = _build(spark, data_dir)
    split = [s for s in b.specs if s.split and s.name not in b.failed_sources]
    grid = spark.createDataFrame([(s.name, s.shard_count) for s in split], "mapping_set string, n int").select(
        "mapping_set", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("shard")
    )
    rel = release.file_release(b, sources=[s.name for s in split])
    shard_no = F.regexp_extract("file", r"-([0-9]+)\.sssom\.tsv$", 1).cast("int")
    per = rel.rows.groupBy("mapping_set", "file").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("shard", shard_no)
    totals = per.groupBy("mapping_set").agg(F.sum("n_rows").alias("_total"))
    j = grid.join(per, ["mapping_set", "shard"], "left").join(totals, "mapping_set", "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    return j.select(
        "mapping_set",
        F.col("shard").cast("int"),
        "file",
        n.cast("long").alias("n_rows"),
        F.when(F.col("_total") > 0, n / F.col("_total")).otherwise(F.lit(0.0)).alias("share"),
    )


def stale_output_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set files already in the output folder that today's build does not rewrite, with the reason."""
    b = _build(spark, data_dir)
    rel = release.file_release(b)
    written = rel.rows.select("mapping_set", "file").distinct()
    return publish.stale_files(b.tables.output_listing.select("path"), written, b.specs)


# ---------------------------------------------------------------------------
# downloaded files


def sniff_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per downloaded file: TAB when its first line holds a tab, else comma."""
    lines = raw_files.file_lines(Tables(spark, data_dir).raw_lines)
    return raw_files.sniff_delimiters(lines)


def scan_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every downloaded file as delimited text: one row per data row and header column."""
    lines = raw_files.file_lines(Tables(spark, data_dir).raw_lines)
    return raw_files.scan_cells(raw_files.data_rows(lines))


def scan_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows whose cell count differs from the header, with the cells dropped."""
    lines = raw_files.file_lines(Tables(spark, data_dir).raw_lines)
    return raw_files.ragged_rows(raw_files.data_rows(lines))


def scan_lossy_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows that are not valid UTF-8, decoded with replacement characters."""
    lines = raw_files.file_lines(Tables(spark, data_dir).raw_lines)
    return raw_files.lossy_rows(raw_files.data_rows(lines))


def scan_mixed_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per downloaded file: line endings by kind, lines and non-empty data rows."""
    raw = Tables(spark, data_dir).raw_lines
    lines = raw_files.file_lines(raw)
    per_file = lines.groupBy(*raw_files.FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if((F.col("line_id") > 0) & (F.col("text") != "")).alias("n_data_rows"),
    )
    ends = raw_files.line_end_counts(raw)
    return ends.join(per_file, raw_files.FILE_KEY, "full").select(
        *raw_files.FILE_KEY,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_lf", "n_crlf", "n_cr", "n_lines", "n_data_rows")],
    )


def locate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configured source matched to its downloaded file by the file name in its URL."""
    return raw_build.locate_sources(Tables(spark, data_dir))


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and download: is the file there, its delimiter, and its header's columns."""
    t = Tables(spark, data_dir)
    headers = raw_files.file_headers(raw_files.file_lines(t.raw_lines))
    return raw_build.validate_sources(t, headers)


def build_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    base: str = DEFAULT_SET_BASE,
    out_root: str | None = None,
    registry_fields: dict[str, str] | None = None,
) -> DataFrame:
    """The full build from the downloaded files: locate, sniff, scan, parse, publish."""
    inputs = raw_build.RawInputs(Tables(spark, data_dir))
    b = inputs.build()
    return _release_all(
        b, base, _output_root(spark, out_root), registry_fields, inputs.input_counts(), file_presence=inputs.presence
    )


# ---------------------------------------------------------------------------
# graph, similarity, sketches, suggestions


def label_term_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of labels and terms linked through mappings of all sets."""
    return graph.components(_build(spark, data_dir).mappings)


def similar_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of labels of one set that are a single character edit apart."""
    return similarity.one_edit_pairs(_build(spark, data_dir).mappings)


def approx_distinct_labels_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, a one-pass estimate of its distinct raw labels, and its exact row count."""
    return sketches.distinct_labels_per_source(Tables(spark, data_dir).curations)


def approx_top_labels(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent raw labels across sources, from mergeable one-pass summaries."""
    return sketches.top_labels(sketches.raw_labels(Tables(spark, data_dir).curations), k)


def suggest_term_for_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms suggested for held-out labels (hash bucket 0 of 10) by a model of the other buckets."""
    return suggest.suggest_for_held_out(_build(spark, data_dir).standard_mappings)


# ---------------------------------------------------------------------------
# side tables and the published table


def quarantine_rejected_rows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Input rows that yield no mapping, with the reason, written to a side table."""
    b = _build(spark, data_dir)
    names = [s.name for s in b.standard_specs if s.name not in b.failed_sources]
    rows = quarantine.raw_label_tag_rows(b.curations, names, b.trait_rows, b.layouts)
    rejected = quarantine.rejected_rows(rows, b.uri_dictionary)
    path = out_path or scratch_path(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_mapping_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The set-partitioned mapping table after replacing only the sets built today."""
    b = _build(spark, data_dir)
    rel = release.file_release(b)
    status = release.run_status(b, rel, release.input_counts(b))
    built = [r["source"] for r in status.where(F.col("status") == "built").select("source").collect()]
    path = table_path or scratch_path(spark, "mapping_table")
    return tables.publish_partitions(b.mappings, built, path, initial=b.tables.published_mappings)


def upsert_published_mappings(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None, table_path: str | None = None
) -> DataFrame:
    """The published table after merging today's mappings into it in place.

    A table that does not exist yet starts from the last publication.
    """
    b = _build(spark, data_dir)
    when = run_time or datetime.now(timezone.utc).replace(microsecond=0)
    path = table_path or scratch_path(spark, "published")
    return tables.upsert_table(b.mappings, [s.name for s in b.specs], F.lit(when), path, b.tables.published_mappings)


def _stream_paths(spark: SparkSession, name: str, root: str | None) -> incremental.StreamPaths:
    root = root or scratch_path(spark, name)
    return incremental.StreamPaths(checkpoint=f"{root}/checkpoint", log=f"{root}/log")


def _drain(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def incremental_mapping_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The merged mapping table kept current from curations read as a stream (checkpointed)."""
    paths = _stream_paths(spark, "incremental", root)
    _drain(incremental.start_incremental_build(spark, data_dir, paths))
    return incremental.merged_from_log(spark, data_dir, paths.log)


def stream_unresolved_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running per-source counts of parsed rows whose URI does not resolve, from a stream."""
    paths = _stream_paths(spark, "unresolved", root)
    _drain(incremental.start_unresolved_counts(spark, data_dir, paths))
    return incremental.unresolved_from_log(spark, paths.log)


def stream_daily_curation_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per source and UTC download day: rows and distinct labels, from a stateful stream."""
    paths = _stream_paths(spark, "daily", root)
    _drain(incremental.start_daily_counts(spark, data_dir, paths))
    return incremental.daily_from_log(spark, paths.log)


def stream_raw_file_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parsed annotation rows of every configured file, from raw lines ingested as a stream."""
    paths = _stream_paths(spark, "raw_ingest", root)
    _drain(incremental.start_raw_ingest(spark, data_dir, paths))
    return incremental.parsed_from_raw_log(spark, data_dir, paths.log)


def release_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per set and kind of change, how many published mappings today's build adds, removes or changes."""
    return tables.change_summary(diff_published_mappings(spark, data_dir))


def diff_published_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, removed and changed mappings of today's build against the published table."""
    b = _build(spark, data_dir)
    return tables.diff(b.tables.published_mappings, b.mappings)


def publish_mapping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mapping set and day: what the published releases added, removed and changed."""
    return history.release_day_counts(Tables(spark, data_dir).read("release_history"))


def mapping_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per mapping and period in which it was published unchanged."""
    return history.validity_periods(Tables(spark, data_dir).read("release_history"))


# ---------------------------------------------------------------------------
# using the mappings, and looking after them


def annotate_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published labels found inside annotation and trait texts, with their terms."""
    b = _build(spark, data_dir)
    texts = b.annotations.select("subject_label").unionByName(b.traits.select("subject_label"))
    return annotate.annotate_texts(texts, b.tables.published_mappings)


def consensus_term_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One term per label across all sources; sources count more the more often they agree with the outcome."""
    b = _build(spark, data_dir)
    columns = PARSED_COLUMNS + [c for c in PARSED_TRAIT_COLUMNS if c not in PARSED_COLUMNS]
    rows = b.annotations.select(PARSED_COLUMNS).unionByName(b.traits.select(PARSED_TRAIT_COLUMNS), allowMissingColumns=True)
    return agreement.consensus_terms(resolve.attach_object_ids(rows, b.tables.prefixes).select(*columns, "object_id"))


def curator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of curators maps the same label to the same term, within and across sets."""
    return agreement.curator_agreement(_build(spark, data_dir).standard_mappings)


def registry_gap_prefixes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """The few URI prefixes whose addition to the registry would resolve most of the rows now lost."""
    return onboarding.registry_gaps(_build(spark, data_dir).unresolved, share)


def infer_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date format that fits most dates of each source, or all that fit them equally well."""
    return onboarding.date_format_candidates(Tables(spark, data_dir).curations)


def load_mapping_files(spark: SparkSession, data_dir: str, base: str = DEFAULT_SET_BASE, out_root: str | None = None) -> DataFrame:
    """Build all mapping set files, then read them back with each file's metadata and full term URIs."""
    root = _output_root(spark, out_root)
    build_all_mapping_sets(spark, data_dir, base, root)
    return mapping_files.read_mapping_files(spark, f"{root}/mappings")


def preview_source_changes(spark: SparkSession, data_dir: str, edited: list[SourceSpec]) -> DataFrame:
    """Which sources an edited configuration still builds, and how their mappings would change; nothing is published."""
    return preview.preview_changes(Tables(spark, data_dir), edited)
