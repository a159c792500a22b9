"""Reports from a folder of delivered files.  All names and prices in the files are made up."""

import pytest

from stockyard.functions.text import parse_float, split_csv
from stockyard.plans import delivered

PRICES = "﻿ticker,open,close,adj_close,low,high,volume,date\n"
MERGED = "ticker;open;close;adj_close;low;high;volume;date;exchange;name;sector;industry\n"


@pytest.fixture
def folder(tmp_path):
    parts = tmp_path / "file=prices_2.csv"
    parts.mkdir()
    (tmp_path / "prices_1.csv").write_text(
        PRICES + "AA,1,10,1,9,11,100,2011-01-03\r\nAA,1,NaN,1,1,99,100,2011-01-04\nBB,1,5,1,5,5,1,2011-01-03\n"
    )
    (parts / "part-0.txt").write_text("AA,x,15,,8,16,201,2011-01-05\nAA,1,15,1,8,16,,2011-01-06\nCC,12.5\n")
    (tmp_path / "mixed_1.txt").write_text('AA,NYSE,"AA, ""X"" INC.",S,I\nAA,NYSE,ZZ,S,I\nBB,1.5,BB,1,2\n')
    trend = lambda t, name, k: "".join(
        f"{t};;{k * close};;;;{volume};{year}-0{month}-01;NYSE;{name};S;{'N/A' if year == 2013 else 'I'}\n"
        for year in (2010, 2011, 2013)
        for month, close, volume in ((1, 4, 10), (2, 5, k))
    )
    (tmp_path / "merged_1.csv").write_text(MERGED + trend("AA", 'A 5" PIPE', 1) + trend("BB", "", 2))
    (tmp_path / "notes.txt").write_text("AA,1,99,1,1,99,100,2011-01-09\n")
    return str(tmp_path)


def test_yearly_stats_from_files(spark, folder):
    rows = [tuple(r) for r in delivered.yearly_stats(spark, folder).collect()]
    assert rows == [("AA", 'AA, "X" INC.', 2011, 50.0, 8.0, 16.0, 150.5)]


def test_merged_file_reports(spark, folder):
    report = [tuple(r) for r in delivered.industry_report(spark, folder).collect()]
    assert report == [("S", "I", year, 25.0, "AA", 25.0, "BB", 12) for year in (2010, 2011)]
    (group,) = delivered.shared_trends(spark, folder).collect()
    assert tuple(group) == (2010, 25.0, 2011, 25.0, 2013, 25.0, ["AA", "BB"], ['A 5" PIPE', None])


def test_quotes_count_only_at_the_start_of_a_field(spark):
    cases = {
        'a;"b;""c""";d': ["a", 'b;"c"', "d"],
        '5" x;3" y;': ['5" x', '3" y', ""],
        ';"";x': ["", "", "x"],
        "": [""],
    }
    lines = spark.createDataFrame([(line,) for line in cases], "line string")
    assert [r[0] for r in lines.select(split_csv("line", ";")).collect()] == list(cases.values())


def test_floats_with_words(spark):
    texts = ["1.5", "-2e3", "+inf", "-Infinity", "nan", "-NaN", "1.2.3", "", "-", "1d", "n/a"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_float("t")).collect()]
    assert str(got) == "[1.5, -2000.0, inf, -inf, nan, nan, None, None, None, None, None]"
