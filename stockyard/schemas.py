"""Declared schemas and fixed header texts of the inputs."""

from pyspark.sql import types as T

PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)

STOCKS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

MERGED = T.StructType(list(PRICES.fields) + list(STOCKS.fields[1:]))

FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PRICE_COLUMNS = [f.name for f in PRICES.fields]
STOCK_COLUMNS = [f.name for f in STOCKS.fields]
MERGED_COLUMNS = [f.name for f in MERGED.fields]
PRICE_NUMERIC_COLUMNS = ["open", "close", "adj_close", "low", "high", "volume"]
STOCK_TEXT_COLUMNS = ["exchange", "name", "sector", "industry"]

# Header lines of the three delivered file layouts.
PRICES_HEADER = "ticker,open,close,adj_close,low,high,volume,date"
STOCKS_HEADER = "ticker,exchange,name,sector,industry"
MERGED_HEADER = "ticker;open;close;adj_close;low;high;volume;date;exchange;name;sector;industry"

# Texts that the company list uses for a missing sector or industry.
MISSING_MARKERS = ["N/A", "NaN"]
