"""A source that cannot be built leaves the others as they are."""

from __future__ import annotations

from dataclasses import replace

from termsmith.plans.build import MappingBuild
from termsmith.sources.tables import Tables


def test_unusable_date_format_fails_one_source_only(spark, sf0001):
    build = MappingBuild(Tables(spark, sf0001))
    rows = {tuple(r) for r in build.mappings.collect()}
    name = next(s.name for s in build.standard_specs if any(r[0] == s.name for r in rows))
    tables = Tables(spark, sf0001)
    tables.specs = [replace(s, date_format="%Y-%Q") if s.name == name else s for s in tables.specs]
    edited = MappingBuild(tables)
    assert name in edited.failed_sources
    assert {tuple(r) for r in edited.mappings.collect()} == {r for r in rows if r[0] != name}
