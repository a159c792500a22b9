"""Delivered-file readers against a plain-Python reading of the same lines (csv module)."""

import csv
import datetime
import os
import re

import pyarrow.parquet as pq
import pytest

from stockyard import schemas
from stockyard.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from stockyard.sources import feed
from stockyard.sources.tables import read_feed_lines

HEADERS = {schemas.PRICES_HEADER, schemas.STOCKS_HEADER, schemas.MERGED_HEADER}


def _lines(data_dir):
    t = pq.read_table(os.path.join(data_dir, "feed_lines.parquet")).to_pylist()
    return t


def _clean(s):
    if s.startswith("﻿"):
        s = s[1:]
    return s.strip(" \r")


def _split(text, sep=","):
    return next(csv.reader([text], delimiter=sep, quotechar='"', doublequote=True))


def _num(s):
    return None if s == "" else (float(s) if re.fullmatch(DECIMAL_PATTERN, s) else "bad")


def _int(s):
    if s == "":
        return None
    if re.fullmatch(INTEGER_PATTERN, s) and -(2**63) <= int(s) < 2**63:
        return int(s)
    return "bad"


def _date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return datetime.date.fromisoformat(s)
    except ValueError:
        return None


def _price_problem(f, expected):
    if len(f) != expected:
        return "field_count"
    if any(_num(x) == "bad" for x in f[1:6]) or _int(f[6]) == "bad":
        return "bad_number"
    if _date(f[7]) is None:
        return "bad_date"
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def feed_df(spark, folder):
    return read_feed_lines(spark, folder)


@pytest.fixture(scope="module")
def raw(folder):
    return _lines(folder)


def test_drop_repeated_headers(feed_df, raw):
    got = sorted(r.line_id for r in feed.drop_repeated_headers(feed_df).collect())
    want = sorted(r["line_id"] for r in raw if _clean(r["line"]) not in HEADERS)
    assert got == want and len(want) < len(raw)


def test_read_price_files(feed_df, raw):
    got = {(r.file, r.line_no): tuple(r)[2:] for r in feed.read_price_files(feed_df).collect()}
    want = {}
    for r in raw:
        if not r["file"].startswith("prices_"):
            continue
        t = _clean(r["line"])
        if t == "" or t in HEADERS:
            continue
        f = _split(t)
        if _price_problem(f, 8) is None:
            want[(r["file"], r["line_no"])] = (
                f[0], *[_num(x) for x in f[1:6]], _int(f[6]), _date(f[7]))
    assert got == want and len(want) > 0


def test_read_stock_files_quotes(feed_df, raw):
    got = {(r.file, r.line_no): tuple(r)[2:] for r in feed.read_stock_files(feed_df).collect()}
    want = {}
    for r in raw:
        if not r["file"].startswith("stocks_"):
            continue
        t = _clean(r["line"])
        if t == "" or t in HEADERS:
            continue
        f = _split(t)
        if len(f) == 5:
            want[(r["file"], r["line_no"])] = (
                f[0], *[None if x in ("", "N/A", "NaN") else x for x in f[1:]])
    assert got == want
    assert any('"' in (v[2] or "") for v in got.values())


def test_quarantine_reasons(feed_df, raw):
    got = {r.line_id: r.reason for r in feed.quarantine_malformed_lines(feed_df).collect()}
    want = {}
    for r in raw:
        t = _clean(r["line"])
        if t == "" or t in HEADERS:
            continue
        kind = r["file"].split("_")[0]
        if kind == "stocks":
            reason = "field_count" if len(_split(t)) != 5 else None
        elif kind == "merged":
            reason = _price_problem(_split(t, ";"), 12)
        elif kind == "mixed":
            f = _split(t)
            reason = None if len(f) == 5 else _price_problem(f, 8)
        else:
            reason = _price_problem(_split(t), 8)
        if reason:
            want[r["line_id"]] = reason
    assert got == want and len(want) > 0


def test_split_mixed_and_name_join(feed_df, raw):
    split = {(r.file, r.line_no): (r.kind, r.ticker, list(r.fields))
             for r in feed.split_mixed_feed(feed_df).collect()}
    want = {}
    names = {}
    prices = []
    for r in raw:
        if not r["file"].startswith("mixed_"):
            continue
        t = _clean(r["line"])
        if t == "" or t.startswith("ticker"):
            continue
        f = _split(t)
        if len(f) in (5, 8):
            want[(r["file"], r["line_no"])] = ("stock" if len(f) == 5 else "price", f[0], f)
        if len(f) == 5 and f[2] != "":
            names[f[0]] = min(names.get(f[0], f[2]), f[2])
        if len(f) == 8:
            vals = [_num(f[2]), _num(f[4]), _num(f[5]), _int(f[6]), _date(f[7])]
            if all(v not in (None, "bad") for v in vals):
                prices.append((f[0], vals))
    assert split == want
    got = sorted(tuple(r) for r in feed.mixed_feed_name_join(feed_df).collect())
    exp = sorted((t, names[t], v[4], v[0], v[1], v[2], v[3]) for t, v in prices if t in names)
    assert got == exp and len(exp) > 0


def test_read_merged_files(feed_df, raw):
    got = {(r.file, r.line_no): r for r in feed.read_merged_files(feed_df).collect()}
    want = {}
    for r in raw:
        if not r["file"].startswith("merged_"):
            continue
        t = _clean(r["line"])
        if t == "" or t.startswith("ticker;"):
            continue
        f = _split(t, ";")
        if len(f) != 12:
            continue
        close, d = _num(f[2]), _date(f[7])
        if close in (None, "bad") or d is None:
            continue
        want[(r["file"], r["line_no"])] = (f[0] or None, close, d, f[9] or None)
    assert {k: (v.ticker, v.close, v.date, v.name) for k, v in got.items()} == want


def test_positional_fields(feed_df, raw):
    got = {(r.file, r.line_no): (r.ticker, r.year, r.name)
           for r in feed.positional_merged_fields(feed_df).collect()}
    want = {}
    for r in raw:
        if not r["file"].startswith("merged_") or r["line_no"] == 1:
            continue
        if r["line"] == schemas.MERGED_HEADER:
            continue
        f = r["line"].split(";")
        if len(f) < 12 or not re.match(r"[0-9]{4}", f[7]):
            continue
        try:
            float(f[2])
        except ValueError:
            continue
        want[(r["file"], r["line_no"])] = (f[0], int(f[7][:4]), f[9])
    assert got == want


def test_file_readers_round_trip(spark, raw, tmp_path):
    """Delivered lines laid out as real files and read back with the file readers."""
    from stockyard.sources import files

    by_file = {}
    for r in sorted(raw, key=lambda r: (r["file"], r["line_no"])):
        by_file.setdefault(r["file"], []).append(r["line"])
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, lines in by_file.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    got = {(r.file, r.line_no): r.line for r in files.read_lines(spark, str(folder)).collect()}
    want = {}
    for name, lines in by_file.items():
        # the text reader ends a line at \n, \r or \r\n
        text = "\n".join(lines) + "\n"
        for i, line in enumerate(text.replace("\r\n", "\n").replace("\r", "\n").split("\n")[:-1], 1):
            want[(name, i)] = line
    assert got == want
    stocks, prices = files.read_mixed_feed(spark, str(folder / "mixed_*"))
    assert stocks.count() > 0 and prices.count() > 0
    inferred = files.read_csv_inferred(spark, str(folder / "stocks_*"))
    assert inferred.columns == schemas.STOCK_COLUMNS


def test_year_helpers(spark):
    from pyspark.sql import functions as F

    from stockyard.functions.dates import parse_year, year_prefix

    df = spark.createDataFrame([("2015-01-02",), ("2015-13-45",), ("x",)], "d string")
    got = [tuple(r) for r in df.select(parse_year("d"), year_prefix(F.col("d"))).collect()]
    assert got == [(2015, 2015), (None, 2015), (None, None)]


def test_delivered_file_counts(feed_df, raw):
    got = {r.file: (r.lines, r.blank, r.headers, r.valid, r.quarantined, r.field_count, r.bad_number, r.bad_date)
           for r in feed.delivered_file_counts(feed_df).collect()}
    want = {}
    for r in raw:
        t = _clean(r["line"])
        kind = r["file"].split("_")[0]
        c = want.setdefault(r["file"], [0] * 8)
        c[0] += 1
        if t == "":
            c[1] += 1
            continue
        if t in HEADERS:
            c[2] += 1
            continue
        if kind == "stocks":
            reason = "field_count" if len(_split(t)) != 5 else None
        elif kind == "merged":
            reason = _price_problem(_split(t, ";"), 12)
        elif kind == "mixed":
            f = _split(t)
            reason = None if len(f) == 5 else _price_problem(f, 8)
        else:
            reason = _price_problem(_split(t), 8)
        if reason is None:
            c[3] += 1
        else:
            c[4] += 1
            c[{"field_count": 5, "bad_number": 6, "bad_date": 7}[reason]] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_feed_jobs_match_sql(spark, folder):
    from conftest import approx_equal_rows, duck, rows_of
    from stockyard.plans import feed as feed_jobs

    for job, sql in (
        (feed_jobs.drop_repeated_headers, feed_jobs.DROP_REPEATED_HEADERS_SQL),
        (feed_jobs.positional_merged_fields, feed_jobs.POSITIONAL_MERGED_FIELDS_SQL),
    ):
        approx_equal_rows(rows_of(job(spark, folder)), duck(folder).execute(sql).fetchall(), tol=0.0)
