"""Loading the input tables of a build from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from termsmith.config import SourceSpec, load_specs


@dataclass
class Tables:
    """The tables of one build, read lazily from ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @cached_property
    def specs(self) -> list[SourceSpec]:
        return load_specs(self.read("source_specs"))

    @property
    def curations(self) -> DataFrame:
        return self.read("curations")

    @property
    def trait_rows(self) -> DataFrame:
        return self.read("trait_rows")

    @property
    def prefixes(self) -> DataFrame:
        return self.read("prefixes")

    @property
    def raw_lines(self) -> DataFrame:
        return self.read("raw_lines")

    @property
    def output_listing(self) -> DataFrame:
        return self.read("output_listing")

    @property
    def published_mappings(self) -> DataFrame:
        return self.read("published_mappings")

    @property
    def source_specs(self) -> DataFrame:
        return self.read("source_specs")
