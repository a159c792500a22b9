"""The complete company list against a plain reading of the same lines in Python."""

import csv
import re

from conftest import duck, rows_of

from stockyard import schemas
from stockyard.operators.cleaning import complete_company_list
from stockyard.plans import cleaning as plans
from stockyard.sources import feed

MISSING = (None, "", "N/A", "NaN")


def read_in_python(stocks, lines):
    """Records from oldest to newest, later ones replacing what they hold."""
    found, listed = {}, set()

    def take(ticker, exchange, name, sector, industry):
        row = found.setdefault(ticker, [None, None, None, None])
        if exchange not in MISSING:
            row[0] = exchange
        if name not in MISSING:
            row[1] = name
        if sector not in MISSING and industry not in MISSING:
            row[2:] = sector, industry

    for place in range(1, 4):  # the smallest value of each column, or pair of the last two, holds
        for row in sorted(stocks, key=lambda r: [v or "" for v in r[place:]], reverse=True):
            kept = [v if i == place or (place == 3 and i == 4) else None for i, v in enumerate(row)]
            take(row[0], *kept[1:])
            if row[3] not in MISSING and row[4] not in MISSING:
                listed.add(row[0])
    for _, file, _, line in sorted(lines):
        text = line.removeprefix("\ufeff").strip(" \r")
        kind = file.split("_")[0]
        fields = next(csv.reader([text], delimiter=";" if kind == "merged" else ","), [])
        number = len(fields) > 1 and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", fields[1])
        company = kind in ("stocks", "mixed") and len(fields) == 5 and not number
        if not text.startswith("ticker") and (company or kind == "merged" and len(fields) == 12):
            take(fields[0], *fields[-4:])
    return [(t, *row, row[2] is not None and t not in listed) for t, row in found.items()]


def test_list_matches_a_plain_reading(spark, sf01):
    con = duck(sf01)
    stocks = con.execute("SELECT * FROM stocks").fetchall()
    want = read_in_python(stocks, con.execute("SELECT line_id, file, line_no, line FROM feed_lines").fetchall())
    got = rows_of(plans.complete_company_list(spark, sf01))
    assert sorted(got, key=str) == sorted(want, key=str) and any(row[-1] for row in got)


def test_newest_values_and_pairs(spark):
    stocks = [
        ("A", "NYSE", "B NAME", "S", "N/A"),
        ("A", "AMEX", "A NAME", None, "I"),
        ("B", "NYSE", None, "S", "Z"),
        ("B", "NYSE", "", "T", "A"),
        ("N/A", "NYSE", "X", "", ""),
    ]
    lines = [
        (5, "stocks_1.csv", 2, '\ufeff A,nyse,"NEW, INC.",NaN,I2\r'),
        (4, "merged_1.csv", 2, "A;x;;;;;;never;N/A;OLD;S4;I4"),
        (6, "mixed_1.txt", 1, "A,12.5,1,2,3"),
        (7, "mixed_1.txt", 2, "ticker,exchange,name,sector,industry"),
        (8, "prices_1.csv", 1, "A,NYSE,PRICE,S,I"),
        (9, "stocks_1.csv", 3, ""),
        (3, "mixed_1.txt", 3, ',AMEX,A "B" C,S,I'),
    ]
    records = feed.company_records(spark.createDataFrame(lines, schemas.FEED_LINES))
    listed = spark.createDataFrame(stocks, schemas.STOCKS)
    assert sorted(rows_of(complete_company_list(listed.union(listed), records))) == [
        ("", "AMEX", 'A "B" C', "S", "I", True),
        ("A", "nyse", "NEW, INC.", "S4", "I4", True),
        ("B", "NYSE", None, "S", "Z", False),
        ("N/A", "NYSE", "X", None, None, False),
    ]
    assert complete_company_list(listed.limit(0), records.limit(0)).count() == 0
