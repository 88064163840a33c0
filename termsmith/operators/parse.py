"""Cleaning raw annotation rows into one row per annotation and term URI.

Order of the steps matters and follows the published format's rules: nulls
become '', cells are trimmed of Unicode white space, rows without a label or
a tag are dropped, labels are HTML-decoded once, dates are normalised, and
only then is the tag split on '|'.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsmith.config import PARSED_COLUMNS, PARSED_TRAIT_COLUMNS, SourceSpec, raw_column_name
from termsmith.functions.dates import is_usable_format, iso_or_raw, parse_date, per_source
from termsmith.functions.text import WHITE_SPACE, clean_cell, html_unescape, unicode_trim


# ---------------------------------------------------------------------------
# cells and tags


def trim_cells(df: DataFrame) -> DataFrame:
    """Every string column: null -> '', then surrounding Unicode white space removed."""
    return df.select(
        *[
            clean_cell(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _sql_white_space() -> str:
    return " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)


# trim_cells in SQL (DuckDB dialect), used to check the plan above.
TRIMMED_CURATIONS_SQL = f"""
SELECT {", ".join(
    f"trim(coalesce({c}, ''), {_sql_white_space()}) AS {c}"
    for c in ("source", "STUDY", "BIOENTITY", "PROPERTY_TYPE", "PROPERTY_VALUE", "SEMANTIC_TAG", "ANNOTATOR", "ANNOTATION_DATE")
)}, fetched_at
FROM curations
"""


def tag_pieces(tag: Column) -> Column:
    """The trimmed, non-empty '|'-separated pieces of a tag cell, in order."""
    pieces = F.transform(F.split(tag, r"\|", -1), lambda p: F.trim(p, F.lit(WHITE_SPACE)))
    return F.filter(pieces, lambda p: p != "")


def explode_tag_column(df: DataFrame, column: str = "semantic_tag") -> DataFrame:
    """One row per non-empty piece of ``column``; the other columns repeat."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(tag_pieces(F.col(column))).alias(column)).select(df.columns)


def explode_tags(tags: DataFrame, column: str = "tag") -> DataFrame:
    """Distinct tag cells -> (tag, position, uri) for each kept piece."""
    return tags.select(F.col(column).alias("tag"), F.posexplode(tag_pieces(F.col(column))).alias("pos", "uri")).select(
        "tag", (F.col("pos") + 1).cast("int").alias("position"), "uri"
    )


# ---------------------------------------------------------------------------
# HTML character references


def entity_dictionary(values: DataFrame) -> DataFrame:
    """Distinct values containing '&' -> (value, decoded, changed).

    Python runs once per distinct value, never per row; rows join back to this
    dictionary (see ``decode_columns``).
    """
    distinct = values.select(F.col(values.columns[0]).alias("value")).where(F.col("value").contains("&")).distinct()
    return distinct.withColumn("decoded", html_unescape("value")).withColumn(
        "changed", F.col("decoded") != F.col("value")
    )


def decode_columns(df: DataFrame, columns: list[str], dictionary: DataFrame | None = None) -> DataFrame:
    """Decode HTML references in ``columns`` once, through a value dictionary.

    Rows without an '&' in any of the columns bypass the join entirely, so the
    common (and hot) labels are never shuffled for decoding.
    """
    if dictionary is None:
        values = None
        for c in columns:
            v = df.select(F.col(c).alias("value"))
            values = v if values is None else values.unionByName(v)
        dictionary = entity_dictionary(values)
    has_amp = None
    for c in columns:
        cond = F.coalesce(F.col(c).contains("&"), F.lit(False))
        has_amp = cond if has_amp is None else (has_amp | cond)
    plain = df.where(~has_amp)
    amp = df.where(has_amp)
    for i, c in enumerate(columns):
        d = dictionary.select(F.col("value").alias(f"_v{i}"), F.col("decoded").alias(f"_d{i}"))
        amp = amp.join(d, amp[c] == d[f"_v{i}"], "left").withColumn(c, F.coalesce(F.col(f"_d{i}"), F.col(c)))
        amp = amp.drop(f"_v{i}", f"_d{i}")
    return plain.unionByName(amp.select(df.columns))


# ---------------------------------------------------------------------------
# standard layout


def date_formats(specs: list[SourceSpec]) -> dict[str, str | None]:
    return {s.name: s.date_format if is_usable_format(s.date_format) else None for s in specs if not s.is_custom}


def normalize_date_column(df: DataFrame, specs: list[SourceSpec], column: str = "mapping_date") -> DataFrame:
    """Dates of sources with a format become YYYY-MM-DD when they parse; others stay."""
    formats = date_formats(specs)
    expr = per_source(F.col("source"), formats, lambda fmt: iso_or_raw(F.col(column), fmt))
    if expr is None:
        return df
    return df.withColumn(column, expr.otherwise(F.col(column)))


def parse_annotations(
    curations: DataFrame, specs: list[SourceSpec], keep: tuple[str, ...] = (), absent_as_null: bool = False
) -> DataFrame:
    """Standard-layout rows -> one clean row per annotation and term URI.

    ``keep`` names input columns carried through unchanged (e.g. fetched_at).
    With ``absent_as_null`` a null optional cell means the file had no such
    column and stays null; otherwise every null is a missing cell and becomes ''.
    """
    optional = (lambda c: unicode_trim(c)) if absent_as_null else clean_cell
    projected = curations.select(
        *[F.col(c) for c in keep],
        F.col("source"),
        clean_cell("PROPERTY_VALUE").alias("subject_label"),
        optional("PROPERTY_TYPE").alias("subject_category"),
        clean_cell("SEMANTIC_TAG").alias("semantic_tag"),
        optional("STUDY").alias("study"),
        optional("BIOENTITY").alias("bioentity"),
        optional("ANNOTATOR").alias("author_label"),
        optional("ANNOTATION_DATE").alias("mapping_date"),
    ).where((F.col("subject_label") != "") & (F.col("semantic_tag") != ""))
    decoded = decode_columns(projected, ["subject_label"])
    dated = normalize_date_column(decoded, specs)
    return explode_tag_column(dated).select(PARSED_COLUMNS + list(keep))


def kept_annotation_rows(curations: DataFrame) -> DataFrame:
    """Rows that pass the required filter, before decoding and the tag split."""
    return curations.select(
        F.col("source"),
        clean_cell("PROPERTY_VALUE").alias("subject_label"),
        clean_cell("SEMANTIC_TAG").alias("semantic_tag"),
    ).where((F.col("subject_label") != "") & (F.col("semantic_tag") != ""))


def date_dictionary(curations: DataFrame, specs: list[SourceSpec]) -> DataFrame:
    """(source, raw) -> iso date and mapping_date, for sources with a date format."""
    formats = {k: v for k, v in date_formats(specs).items() if v}
    raw = (
        curations.where(F.col("source").isin(sorted(formats)))
        .select("source", clean_cell("ANNOTATION_DATE").alias("raw"))
        .where(F.col("raw") != "")
        .distinct()
    )
    iso = per_source(F.col("source"), formats, lambda fmt: parse_date(F.col("raw"), fmt))
    if iso is None:
        iso = F.lit(None).cast("date")
    return raw.withColumn("iso", iso).withColumn(
        "mapping_date", F.coalesce(F.date_format("iso", "yyyy-MM-dd"), F.col("raw"))
    )


# ---------------------------------------------------------------------------
# custom layout


@dataclass(frozen=True)
class TraitLayout:
    """How one custom-layout source's stored columns become parsed columns."""

    spec: SourceSpec
    columns: dict[str, str | None]  # parsed name -> stored column, None when absent
    error: str | None = None


def trait_layout(spec: SourceSpec, stored_columns: list[str]) -> TraitLayout:
    mapped = spec.mapped()
    columns: dict[str, str | None] = {}
    for parsed in ("subject_label", "semantic_tag"):
        if parsed not in mapped:
            return TraitLayout(spec, {}, f"no column maps to {parsed}")
    for parsed, raw in mapped.items():
        stored = raw_column_name(raw)
        if stored not in stored_columns:
            return TraitLayout(spec, {}, f"mapped column {raw!r} is absent")
        columns[parsed] = stored
    columns.setdefault("subject_category", None)
    olc = spec.object_label_column
    stored_olc = raw_column_name(olc) if olc else None
    columns["object_label"] = stored_olc if stored_olc in stored_columns else None
    return TraitLayout(spec, columns)


def trait_layouts(specs: list[SourceSpec], stored_columns: list[str]) -> list[TraitLayout]:
    return [trait_layout(s, stored_columns) for s in specs if s.is_custom]


def _layout_rows(trait_rows: DataFrame, layout: TraitLayout, absent_as_null: bool = False) -> DataFrame:
    def pick(parsed: str) -> Column:
        stored = layout.columns.get(parsed)
        if not stored:
            return F.lit(None).cast("string")
        return F.when(F.col(stored).isNotNull(), clean_cell(stored)) if absent_as_null else clean_cell(stored)

    return trait_rows.where(F.col("source") == layout.spec.name).select(
        F.col("source"),
        pick("subject_label").alias("subject_label"),
        pick("subject_category").alias("subject_category"),
        pick("object_label").alias("object_label"),
        pick("semantic_tag").alias("semantic_tag"),
    )


def trait_layout_rows(trait_rows: DataFrame, layouts: list[TraitLayout], absent_as_null: bool = False) -> DataFrame | None:
    """Custom-layout rows through their column maps, cleaned, before any filter."""
    parts = [_layout_rows(trait_rows, lay, absent_as_null) for lay in layouts if lay.error is None]
    if not parts:
        return None
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df


def kept_trait_rows(trait_rows: DataFrame, layouts: list[TraitLayout], absent_as_null: bool = False) -> DataFrame | None:
    """Custom-layout rows through their column maps, after the required filter."""
    df = trait_layout_rows(trait_rows, layouts, absent_as_null)
    if df is None:
        return None
    return df.where((F.col("subject_label") != "") & (F.col("semantic_tag") != ""))


def parse_trait_mappings(trait_rows: DataFrame, layouts: list[TraitLayout], absent_as_null: bool = False) -> DataFrame:
    """Custom-layout rows -> one clean row per trait label and term URI."""
    kept = kept_trait_rows(trait_rows, layouts, absent_as_null)
    if kept is None:
        return empty_like(trait_rows.sparkSession, PARSED_TRAIT_COLUMNS)
    decoded = decode_columns(kept, ["subject_label", "object_label"])
    return explode_tag_column(decoded).select(PARSED_TRAIT_COLUMNS)


def empty_like(spark, columns: list[str]) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
