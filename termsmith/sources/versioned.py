"""Parquet tables that are published as a whole.

New rows go to new folders, which nobody reads yet.  A small numbered file then names
all folders of the table, and readers take the one with the highest number.  A reader
so sees a publication whole or not at all, and one that has already begun keeps its files.

    table/data/<publication>/[column=value/]part-*.parquet
    table/versions/00000001

Of two writers that start from the same version, the second fails and changes nothing.
Older folders stay until the owner of the table removes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Version:
    """Number and folders of a version; ``batch`` is the last micro-batch of a stream in it."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    batch: int = -1


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _names(self, folder: str) -> list[str]:
        path = self._fs.Path(folder)
        system = path.getFileSystem(self._conf)
        return [s.getPath().getName() for s in system.listStatus(path)] if system.exists(path) else []

    def current(self) -> Version:
        """The latest version, or an empty one with number 0."""
        number = max((int(n) for n in self._names(f"{self.path}/versions") if n.isdigit()), default=0)
        if not number:
            return Version()
        text = self.spark.read.text(f"{self.path}/versions/{number:08d}", wholetext=True).first()[0]
        return Version(number, **json.loads(text))

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """Rows of the latest version, or of the folders given."""
        folders = self.current().folders if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        data = f"{self.path}/data"
        reader = self.spark.read.schema(self.schema).option("basePath", data)
        return reader.parquet(*(f"{data}/{f}" for f in folders)).select(self.schema.names)

    def write(self, rows: DataFrame, partition: str | None = None) -> list[str]:
        """Store rows that no version holds yet; returns their folders, one for each value of ``partition``."""
        name = f"publication={uuid.uuid4().hex}"
        writer = rows.select(self.schema.names).write
        (writer.partitionBy(partition) if partition else writer).parquet(f"{self.path}/data/{name}")
        if not partition:
            return [name]
        return sorted(f"{name}/{n}" for n in self._names(f"{self.path}/data/{name}") if n.startswith(f"{partition}="))

    def switch(self, old: Version, folders: list[str], batch: int = -1) -> None:
        """Make ``folders`` the table, unless another version has followed ``old`` already."""
        target = self._fs.Path(f"{self.path}/versions/{old.number + 1:08d}")
        staged = self._fs.Path(f"{self.path}/versions/.{uuid.uuid4().hex}")
        out = staged.getFileSystem(self._conf).create(staged, False)
        try:
            out.write(bytearray(json.dumps({"folders": folders, "batch": batch}).encode()))
        finally:
            out.close()
        never_replace = self.spark.sparkContext._gateway.new_array(self._fs.Options.Rename, 0)
        self._fs.FileContext.getFileContext(target.toUri(), self._conf).rename(staged, target, never_replace)

    def replace_partitions(self, rows: DataFrame, partition: str, values: list[str]) -> None:
        """Put ``rows`` in place of all rows whose ``partition`` is one of ``values``; the others stay."""
        old = self.current()
        kept = [f for f in old.folders if unquote(f.split(f"/{partition}=", 1)[1]) not in values]
        self.switch(old, kept + self.write(rows, partition))
