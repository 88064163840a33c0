"""Streams restarted from their checkpoint end with the batch answer: no loss, no double counting."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from termsmith import jobs
from termsmith.streaming import incremental


@pytest.fixture(scope="module")
def arriving(spark, sf0001, tmp_path_factory):
    """A folder whose curations arrive as four files (rows shuffled across them)."""
    folder = str(tmp_path_factory.mktemp("arriving"))
    for name in ("source_specs", "prefixes", "trait_rows", "raw_lines"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    cur = spark.read.parquet(f"{sf0001}/curations.parquet").withColumn("_part", F.pmod(F.xxhash64("BIOENTITY", "fetched_at"), F.lit(4)))
    staged = f"{folder}/_staged"
    cur.write.partitionBy("_part").parquet(staged)
    return folder, staged


def _release(folder, staged, parts):
    target = f"{folder}/curations.parquet"
    os.makedirs(target, exist_ok=True)
    for p in parts:
        src = f"{staged}/_part={p}"
        for i, f in enumerate(sorted(x for x in os.listdir(src) if x.endswith(".parquet"))):
            os.link(f"{src}/{f}", f"{target}/part-{p}-{i}.parquet")


def test_incremental_build_survives_a_restart(spark, sf0001, arriving, tmp_path):
    folder, staged = arriving
    paths = incremental.StreamPaths(str(tmp_path / "ckpt"), str(tmp_path / "log"))

    def run() -> None:
        q = incremental.start_incremental_build(spark, folder, paths, max_files=1, merged_batches=2)
        q.processAllAvailable()
        q.stop()

    _release(folder, staged, [0, 1])
    run()
    last = max((tmp_path / "ckpt" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    last.unlink()  # as if the stream had stopped after a batch was stored, but before it was marked as done
    _release(folder, staged, [2, 3])
    run()
    run()
    table = incremental.VersionedTable(spark, paths.log, incremental.PARTIAL_SCHEMA).current()
    assert table.number == table.batch + 1 >= 4 and len(table.folders) <= 2
    merged = incremental.merged_from_log(spark, folder, paths.log)
    assert_same_rows(merged, jobs.convert_mappings(spark, sf0001))


def test_unresolved_and_daily_counts_match_the_table(spark, sf0001, arriving, tmp_path):
    folder, staged = arriving
    _release(folder, staged, [])
    p1 = incremental.StreamPaths(str(tmp_path / "c1"), str(tmp_path / "l1"))
    p2 = incremental.StreamPaths(str(tmp_path / "c2"), str(tmp_path / "l2"))
    for start, paths in ((incremental.start_unresolved_counts, p1), (incremental.start_daily_counts, p2)):
        for _ in range(2):
            q = start(spark, folder, paths, max_files=1)
            q.processAllAvailable()
            q.stop()
    got = incremental.unresolved_from_log(spark, p1.log)
    expected = jobs.unresolved_summary(spark, sf0001).where(~F.col("source").isin("traitcat", "traitcat_beta"))
    assert_same_rows(got, expected)
    daily = incremental.daily_from_log(spark, p2.log).toPandas()
    cur = spark.read.parquet(f"{sf0001}/curations.parquet").toPandas()
    assert daily.n_rows.sum() == len(cur)


def test_raw_ingest_matches_the_scan(spark, sf0001, arriving, tmp_path):
    folder, _ = arriving
    got = jobs.stream_raw_file_ingest(spark, folder, root=str(tmp_path / "raw"))
    assert got.count() > 0
    again = incremental.parsed_from_raw_log(spark, folder, str(tmp_path / "raw" / "log"))
    assert_same_rows(got, again)
    per_file = got.groupBy("source", "download_id").agg(F.max("row_no").alias("m")).collect()
    scan = jobs.scan_mixed_newlines(spark, sf0001).collect()
    rows = {r.file_name: r.n_data_rows for r in scan}
    assert all(r.m <= max(rows.values()) for r in per_file)
    late = spark.read.parquet(str(tmp_path / "raw" / "log")).withColumn("line_no", F.col("line_no") + 1)
    late.write.partitionBy("batch_id").parquet(str(tmp_path / "late"))
    assert incremental.parsed_from_raw_log(spark, folder, str(tmp_path / "late")).isEmpty()  # line 1 is still to come
