"""Raw file scanning agrees with plain Python over each file's concatenated bytes."""

from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd
import pytest

from helpers import assert_same_rows
from termsmith import jobs


def _files(raw):
    files = {}
    for r in raw.sort_values(["download_id", "file_name", "line_no"]).itertuples():
        files.setdefault((r.download_id, r.file_name), bytearray()).extend(bytes(r.content))
    return {k: bytes(v) for k, v in files.items()}


def _lines(data: bytes) -> list[bytes]:
    parts = re.split(rb"\r\n|\r|\n", data)
    if parts and parts[-1] == b"":
        parts.pop()
    return parts


def _expected_cells(files):
    out = []
    for (dl, fn), data in files.items():
        lines = _lines(data)
        header = lines[0].decode("utf-8", "replace").removeprefix("\ufeff")
        delim = "\t" if "\t" in header else ","
        names = header.split(delim)
        if len(set(names)) != len(names):
            continue
        row_no = 0
        for line in lines[1:]:
            text = line.decode("utf-8", "replace")
            if text == "":
                continue
            row_no += 1
            cells = text.split(delim)
            for i, n in enumerate(names):
                out.append((dl, fn, row_no, n, cells[i] if i < len(cells) else None))
    return out


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_scan_matches_python(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_lines.parquet").toPandas()
    expected = _expected_cells(_files(raw))
    actual = jobs.scan_delimited_files(spark, folder)
    expected = pd.DataFrame(expected, columns=["download_id", "file_name", "row_no", "column_name", "value"])
    assert_same_rows(actual, expected)


def test_newline_counts_match_python(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_lines.parquet").toPandas()
    got = {(r.download_id, r.file_name): r for r in jobs.scan_mixed_newlines(spark, folder).collect()}
    for key, data in _files(raw).items():
        crlf = data.count(b"\r\n")
        r = got[key]
        assert (r.n_crlf, r.n_lf, r.n_cr) == (crlf, data.count(b"\n") - crlf, data.count(b"\r") - crlf)
        lines = _lines(data)
        assert r.n_lines == len(lines)
        assert r.n_data_rows == sum(1 for x in lines[1:] if x != b"")


def test_lossy_rows_match_python(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_lines.parquet").toPandas()
    expected = []
    for (dl, fn), data in _files(raw).items():
        row_no = 0
        for line in _lines(data)[1:]:
            if line == b"":
                continue
            row_no += 1
            try:
                line.decode("utf-8")
            except UnicodeDecodeError:
                text = line.decode("utf-8", "replace")
                expected.append((dl, fn, row_no, text.count("\ufffd") - line.count(b"\xef\xbf\xbd"), text))
    got = [(r.download_id, r.file_name, r.row_no, r.n_replaced, r.text) for r in jobs.scan_lossy_utf8(spark, folder).collect()]
    assert Counter(got) == Counter(expected)
