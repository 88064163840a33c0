"""Source specifications, slot names and the constants of the mapping format."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

PREDICATE_ID = "skos:closeMatch"
MAPPING_JUSTIFICATION = "semapv:ManualMappingCuration"
SUBJECT_TYPE = "rdfs literal"
DEFAULT_SPLIT_COUNT = 16
DEFAULT_SET_BASE = "https://w3id.org/sssom/mappings"

# Prefixes every SSSOM reader already knows; they are left out of a file's
# curie map (compared in lower case).
BUILTIN_PREFIXES = ["owl", "rdf", "rdfs", "semapv", "skos", "sssom", "xsd", "linkml"]

# Standard-layout raw columns and the parsed names they become.
REQUIRED_COLUMNS = {"PROPERTY_VALUE": "subject_label", "SEMANTIC_TAG": "semantic_tag"}
OPTIONAL_COLUMNS = {
    "PROPERTY_TYPE": "subject_category",
    "STUDY": "study",
    "BIOENTITY": "bioentity",
    "ANNOTATOR": "author_label",
    "ANNOTATION_DATE": "mapping_date",
}
# Column-map targets that a custom layout may use; any other target is ignored.
CUSTOM_TARGETS = {
    "PROPERTY_VALUE": "subject_label",
    "SEMANTIC_TAG": "semantic_tag",
    "PROPERTY_TYPE": "subject_category",
}

# Columns of a built mapping set in SSSOM slot order.
MAPPING_SLOTS = [
    "subject_label",
    "subject_category",
    "predicate_id",
    "object_id",
    "object_label",
    "mapping_justification",
    "author_label",
    "mapping_date",
]
# The identity of a mapping within its set.
MAPPING_KEY = ["mapping_set", "subject_label", "subject_category", "object_label", "object_id"]
MAPPING_COLUMNS = ["mapping_set"] + MAPPING_SLOTS

PARSED_COLUMNS = [
    "source",
    "subject_label",
    "subject_category",
    "semantic_tag",
    "study",
    "bioentity",
    "author_label",
    "mapping_date",
]
PARSED_TRAIT_COLUMNS = ["source", "subject_label", "subject_category", "object_label", "semantic_tag"]


@dataclass(frozen=True)
class SourceSpec:
    """How one configured source is read and published."""

    name: str
    source_pos: int
    import_url: str
    subject_source: str | None = None
    description: str | None = None
    date_format: str | None = None
    column_map: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    object_label_column: str | None = None
    split: bool = False
    split_count: int | None = None

    @property
    def is_custom(self) -> bool:
        return bool(self.column_map)

    @property
    def shard_count(self) -> int:
        return self.split_count or DEFAULT_SPLIT_COUNT

    def mapped(self) -> dict[str, str]:
        """Parsed column name -> raw column name, for the targets that count."""
        out: dict[str, str] = {}
        for raw, target in self.column_map:
            if target in CUSTOM_TARGETS:
                out[CUSTOM_TARGETS[target]] = raw
        return out


def load_specs(source_specs: DataFrame) -> list[SourceSpec]:
    """Read the source configuration table (a few rows) in source_pos order."""
    specs = []
    for r in source_specs.orderBy("source_pos").collect():
        cmap: tuple[tuple[str, str], ...] = ()
        if r["column_map_from"] is not None and r["column_map_to"] is not None:
            cmap = tuple(zip(r["column_map_from"], r["column_map_to"]))
        specs.append(
            SourceSpec(
                name=r["name"],
                source_pos=r["source_pos"],
                import_url=r["import_url"],
                subject_source=r["subject_source"],
                description=r["description"],
                date_format=r["date_format"],
                column_map=cmap,
                object_label_column=r["object_label_column"],
                split=bool(r["split"]),
                split_count=r["split_count"],
            )
        )
    return specs


def raw_column_name(name: str) -> str:
    """The stored column that holds a raw header name: lower case, '_' per space."""
    return name.lower().replace(" ", "_")
