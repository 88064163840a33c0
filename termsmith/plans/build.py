"""The mapping build as one multi-source Spark plan.

``MappingBuild`` holds the shared intermediate DataFrames of a build (parsed
rows, URI dictionary, merged mappings) so that a job using several of them
plans each one once.  Every source is processed in the same distributed plan:
the source name is part of every key, so sources never merge with each other
and the hot source is spread over as many tasks as its keys allow.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.config import MAPPING_COLUMNS, SourceSpec
from termsmith.functions.dates import is_usable_format
from termsmith.operators import merge, parse, resolve
from termsmith.session import durable
from termsmith.sources.tables import Tables


class MappingBuild:
    """Shared plan pieces of one build over one set of input tables."""

    def __init__(
        self,
        tables: Tables,
        curations: DataFrame | None = None,
        trait_rows: DataFrame | None = None,
        failures: dict[str, str] | None = None,
        absent_as_null: bool = False,
        specs: list[SourceSpec] | None = None,
    ):
        """``curations``/``trait_rows`` replace the stored tables (e.g. rows scanned
        from downloaded files); ``failures`` marks sources already known to fail;
        ``absent_as_null`` keeps null optional cells null (column absent in the file);
        ``specs`` replaces the stored configuration."""
        self.tables = tables
        self.spark = tables.spark
        self._curations = curations
        self._trait_rows = trait_rows
        self._failures = dict(failures or {})
        self.absent_as_null = absent_as_null
        self.specs = specs if specs is not None else tables.specs

    def for_source(self, source: str) -> MappingBuild:
        """The build of one source alone, which reads no other source's rows."""
        return self.for_sources([source])

    def for_sources(self, names: list[str]) -> MappingBuild:
        """The build of some sources alone, which reads no other source's rows."""
        own = F.col("source").isin(names)
        return MappingBuild(self.tables, self.curations.where(own), self.trait_rows.where(own), self._failures, self.absent_as_null, self.specs)

    # -- configuration -----------------------------------------------------

    @cached_property
    def standard_specs(self) -> list[SourceSpec]:
        return [s for s in self.specs if not s.is_custom]

    @property
    def trait_rows(self) -> DataFrame:
        return self._trait_rows if self._trait_rows is not None else self.tables.trait_rows

    @cached_property
    def layouts(self) -> list[parse.TraitLayout]:
        layouts = parse.trait_layouts(self.specs, self.trait_rows.columns)
        return [
            parse.TraitLayout(lay.spec, {}, self._failures[lay.spec.name]) if lay.spec.name in self._failures else lay
            for lay in layouts
        ]

    @cached_property
    def failed_sources(self) -> dict[str, str]:
        failed = {lay.spec.name: lay.error for lay in self.layouts if lay.error}
        failed |= {s.name: f"unusable date format {s.date_format!r}" for s in self.standard_specs if not is_usable_format(s.date_format)}
        failed.update(self._failures)
        return failed

    # -- parsed rows -------------------------------------------------------

    @property
    def curations(self) -> DataFrame:
        return self._curations if self._curations is not None else self.tables.curations

    @cached_property
    def input_sources(self) -> DataFrame:
        """(source) of every input row, those of failing sources included."""
        return self.curations.select("source").unionByName(self.trait_rows.select("source"))

    @cached_property
    def annotations(self) -> DataFrame:
        """parse_annotations rows of every standard source present in curations."""
        return parse.parse_annotations(self.curations, self.specs, absent_as_null=self.absent_as_null)

    @cached_property
    def configured_annotations(self) -> DataFrame:
        """Parsed rows of configured standard sources only (what the build publishes)."""
        names = [s.name for s in self.standard_specs if s.name not in self.failed_sources]
        return self.annotations.where(F.col("source").isin(names))

    @cached_property
    def traits(self) -> DataFrame:
        return parse.parse_trait_mappings(self.trait_rows, self.layouts, self.absent_as_null)

    @cached_property
    def parsed_tags(self) -> DataFrame:
        """(source, semantic_tag) of every parsed row that the build publishes, repeats kept."""
        return self.all_tags.where(F.col("source").isin([s.name for s in self.specs if s.name not in self.failed_sources]))

    @cached_property
    def all_tags(self) -> DataFrame:
        """(source, semantic_tag) of every parsed row of both layouts, repeats kept, whether or not its source can be built.

        Decoding and dates never change tags or row counts, so this reads only
        the label and tag columns and skips both.
        """
        standard = parse.kept_annotation_rows(self.curations)
        tags = parse.explode_tag_column(standard.select("source", "semantic_tag"))
        kept = parse.kept_trait_rows(self.trait_rows, self.layouts)
        if kept is not None:
            tags = tags.unionByName(parse.explode_tag_column(kept.select("source", "semantic_tag")))
        return tags

    # -- resolution --------------------------------------------------------

    @cached_property
    def uri_dictionary(self) -> DataFrame:
        """(semantic_tag, object_id, curie_prefix, uri_prefix) of every distinct URI."""
        return resolve.resolve_uris(self.all_tags.select("semantic_tag").distinct(), self.tables.prefixes)

    @cached_property
    def resolved_annotations(self) -> DataFrame:
        return resolve.attach_object_ids(self.configured_annotations, self.tables.prefixes)

    @cached_property
    def resolved_traits(self) -> DataFrame:
        return resolve.attach_object_ids(self.traits, self.tables.prefixes)

    @cached_property
    def resolved_tags(self) -> DataFrame:
        """(source, semantic_tag, object_id, curie_prefix, uri_prefix) of resolved parsed rows."""
        return resolve.attach_object_ids(self.parsed_tags, self.tables.prefixes)

    @cached_property
    def unresolved(self) -> DataFrame:
        """(source, semantic_tag, subject_label) of parsed rows that do not resolve."""
        cols = ["source", "semantic_tag", "subject_label"]
        parsed = self.configured_annotations.select(cols).unionByName(self.traits.select(cols))
        return resolve.unresolved_rows(parsed, self.tables.prefixes)

    # -- mappings ----------------------------------------------------------

    @cached_property
    def standard_mappings(self) -> DataFrame:
        return merge.merge_standard(self.resolved_annotations)

    @cached_property
    def custom_mappings(self) -> DataFrame:
        return merge.merge_custom(self.resolved_traits)

    @cached_property
    def mappings(self) -> DataFrame:
        """convert_mappings: merged mappings of every configured source."""
        return self.standard_mappings.unionByName(self.custom_mappings).select(MAPPING_COLUMNS)

    @cached_property
    def observed_expansions(self) -> DataFrame:
        # Repeated URIs are dropped first: one URI may stand in a tenth of all rows.
        return resolve.observed_expansions(resolve.attach_object_ids(self.parsed_tags.distinct(), self.tables.prefixes))

    def isolate(self) -> MappingBuild:
        """Materialise the build, without the sources that raise an error while their rows are read.

        All sources are built together.  Only when that fails is each built alone, to
        find those at fault; they count as failed, and the others are built together again.
        """
        try:
            return self.materialize()
        except PySparkException as error:
            found = {}
            for spec in self.specs:
                try:
                    self.for_source(spec.name).materialize()
                except PySparkException as own:
                    found[spec.name] = f"error while reading its rows: {str(own).splitlines()[0]}"
            if not found or len(found) == len(self.specs):
                raise error
        sources = self.input_sources
        sound = self.for_sources([s.name for s in self.specs if s.name not in found])
        sound._failures |= found
        self.__dict__ |= sound.materialize().__dict__
        self.input_sources = sources
        return self

    def materialize(self) -> MappingBuild:
        """Keep the merged mappings and observed stems in the checkpoint folder.

        A release reads them several times (numbering, prefix maps, status); this
        computes each once and cuts their lineage.  Call before using them.
        """
        if "mappings" not in self.__dict__:
            self.__dict__["mappings"] = durable(self.mappings)
            self.__dict__["observed_expansions"] = durable(self.observed_expansions)
        return self
