"""Readers for delivered text files, given as one row per line (line_id, file, line_no, line).

Four kinds of delivered files are told apart by their name prefix:

* ``prices_*``  comma-separated daily bars with header;
* ``stocks_*``  comma-separated company rows with header, quoted names;
* ``merged_*``  semicolon-separated bars followed by company fields, with header;
* ``mixed_*``   a company file followed by a price file in one text, each with its header.

Lines are parsed with built-in string functions only (CSV-style splitting with a regular
expression, strict number and date parsing), so parsing runs in generated code on the
executors, one line at a time, with no driver-side or Python work.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.functions.text import (
    clean_line,
    nullify_markers,
    parse_decimal,
    parse_float,
    parse_integer,
    parse_iso_date,
    split_csv,
    split_plain,
)

HEADERS = [schemas.PRICES_HEADER, schemas.STOCKS_HEADER, schemas.MERGED_HEADER]
PRICE_NUMBERS = ["open", "close", "adj_close", "low", "high"]


def lines_of_kind(feed: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose name starts with ``prefix`` (for example ``"prices_"``)."""
    return feed.where(F.col("file").startswith(prefix))


def with_text(feed: DataFrame) -> DataFrame:
    """Adds ``text``: the line without byte-order mark, surrounding spaces and carriage return."""
    return feed.withColumn("text", clean_line("line"))


def is_header(text: Column) -> Column:
    return text.isin(*HEADERS)


def drop_repeated_headers(feed: DataFrame) -> DataFrame:
    """All lines except header lines, wherever they appear; blank lines are kept."""
    return (
        with_text(feed)
        .where(~is_header(F.col("text")))
        .select("line_id", "file", "line_no", "line")
    )


def _number_ok(field: Column) -> Column:
    """An empty field or a plain decimal number."""
    return (field == "") | parse_decimal(field).isNotNull()


def _integer_ok(field: Column) -> Column:
    return (field == "") | parse_integer(field).isNotNull()


def _empty_null(field: Column) -> Column:
    return F.when(field != "", field)


def _price_fields(fields: Column, offset: int = 0) -> dict[str, Column]:
    """Typed price columns from split fields; empty numeric fields become null."""
    f = [F.get(fields, offset + i) for i in range(8)]
    return {
        "ticker": f[0],
        "open": parse_decimal(f[1]),
        "close": parse_decimal(f[2]),
        "adj_close": parse_decimal(f[3]),
        "low": parse_decimal(f[4]),
        "high": parse_decimal(f[5]),
        "volume": parse_integer(f[6]),
        "date": parse_iso_date(f[7]),
    }


def _price_problem(fields: Column, expected: int) -> Column:
    """First problem of a price line split into fields: field_count, bad_number, bad_date;
    null when the line is valid."""
    numbers_ok = _number_ok(F.get(fields, 1))
    for i in range(2, 6):
        numbers_ok = numbers_ok & _number_ok(F.get(fields, i))
    numbers_ok = numbers_ok & _integer_ok(F.get(fields, 6))
    return (
        F.when(F.size(fields) != expected, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(parse_iso_date(F.get(fields, 7)).isNull(), F.lit("bad_date"))
    )


def _parse_once(df: DataFrame, split: Column, build) -> DataFrame:
    """Split each line once and derive every parsed column from that one split.

    ``build`` maps the split fields to a struct of derived columns.  The struct is produced
    by a generator (``inline`` over a one-element array), so the optimizer cannot copy the
    split into each later reference: every line is split exactly once.
    """
    return df.select("*", F.inline(F.transform(F.array(split), build)))


def _price_struct(fields: Column, expected: int) -> Column:
    typed = _price_fields(fields)
    return F.struct(
        fields.alias("f"),
        _price_problem(fields, expected).alias("problem"),
        *[typed[c].alias(c) for c in schemas.PRICE_COLUMNS],
    )


def _data_lines(feed: DataFrame, prefix: str) -> DataFrame:
    return (
        with_text(lines_of_kind(feed, prefix))
        .where((F.col("text") != "") & ~is_header(F.col("text")))
    )


def read_price_files(feed: DataFrame, with_line_id: bool = False) -> DataFrame:
    """Typed daily bars from ``prices_*`` files: exactly 8 fields, numbers parse (empty is
    null), volume a 64-bit integer, date a valid yyyy-MM-dd.  Other lines are dropped."""
    parsed = _parse_once(_data_lines(feed, "prices_"), split_csv("text"), lambda f: _price_struct(f, 8))
    keys = ["line_id"] if with_line_id else ["file", "line_no"]
    return parsed.where(F.col("problem").isNull()).select(*keys, *schemas.PRICE_COLUMNS)


def mixed_as(feed: DataFrame, prefix: str) -> DataFrame:
    """The lines with mixed files named as files of one kind (for example ``"prices_"``), so
    that its reader takes the lines of that kind from them and drops the rest."""
    return feed.withColumn("file", F.regexp_replace("file", "^mixed_", f"{prefix}mixed_"))


def latest_bars(feed: DataFrame) -> DataFrame:
    """One bar per ticker and date from the price and mixed files: of several valid lines with
    a close, the one with the largest ``line_id``."""
    return newest_bars(read_price_files(mixed_as(feed, "prices_"), with_line_id=True))


def newest_bars(bars: DataFrame) -> DataFrame:
    """Of the bars with a close, those with the largest ``line_id`` of their ticker and date."""
    bars = bars.where(F.col("close").isNotNull())
    values = [c for c in schemas.PRICE_COLUMNS if c not in ("ticker", "date")]
    latest = bars.groupBy("ticker", "date").agg(F.max_by(F.struct(*values), "line_id").alias("bar"))
    return latest.select("ticker", "date", "bar.*").select(*schemas.PRICE_COLUMNS)


def bars_and_companies(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete price rows and company rows from the price, company and mixed files, whatever
    the kind of the file.  A price line has 8 fields with numeric close, low and high, an
    integer volume and a valid date; a company line has 5 fields, the second of them no
    number (it would be a cut-off price line).  Lines starting with 'ticker' are skipped."""
    text = F.col("text")
    lines = with_text(feed).where(
        F.col("file").rlike("^(prices|stocks|mixed)_") & (text != "") & ~text.startswith("ticker")
    )
    split = _parse_once(lines, split_csv("text"), lambda f: F.struct(f.alias("f"))).select("f")
    typed = _price_fields(F.col("f"))
    prices = (
        split.where(F.size("f") == 8)
        .select(*[typed[c].alias(c) for c in schemas.PRICE_COLUMNS])
        .dropna(subset=["close", "low", "high", "volume", "date"])
    )
    stocks = split.where((F.size("f") == 5) & parse_decimal(F.get("f", 1)).isNull()).select(
        *[F.get("f", i).alias(c) for i, c in enumerate(schemas.STOCK_COLUMNS)]
    )
    return prices, stocks


def company_records(feed: DataFrame) -> DataFrame:
    """The company fields of all delivered lines, with their ``line_id`` and missing markers nulled:
    5-field lines of company and mixed files (the second field no number, or it would be a
    cut-off price line) and 12-field lines of merged files, whatever their price fields hold.
    Lines starting with 'ticker' are skipped."""
    merged, fields = F.col("file").startswith("merged_"), F.col("fields")
    lines = with_text(feed).where(F.col("file").rlike("^(stocks|mixed|merged)_") & ~F.col("text").startswith("ticker"))
    split = F.when(merged, split_csv("text", ";")).otherwise(split_csv("text"))
    company = (F.size(fields) == 5) & parse_decimal(F.get(fields, 1)).isNull()
    return (
        _parse_once(lines, split, lambda f: F.struct(f.alias("fields")))
        .where(F.when(merged, F.size(fields) == 12).otherwise(company))
        .select(
            "line_id",
            F.get(fields, 0).alias("ticker"),
            *[
                nullify_markers(F.try_element_at(fields, F.lit(place))).alias(name)
                for place, name in enumerate(schemas.STOCK_TEXT_COLUMNS, -4)
            ],
        )
    )


def price_file_report(feed: DataFrame) -> DataFrame:
    """Per ``prices_*`` file: data lines (not blank, not header), lines kept and dropped."""
    parsed = _parse_once(
        _data_lines(feed, "prices_"),
        split_csv("text"),
        lambda f: F.struct(_price_problem(f, 8).alias("problem")),
    )
    ok = F.col("problem").isNull()
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(ok).alias("kept"),
        F.count_if(~ok).alias("dropped"),
    )


def read_stock_files(feed: DataFrame) -> DataFrame:
    """Company rows from ``stocks_*`` files: exactly 5 CSV-style fields; empty text, 'N/A'
    and 'NaN' become null in exchange, name, sector and industry; ticker kept as written."""

    def build(f: Column) -> Column:
        cols = [F.get(f, i) for i in range(5)]
        return F.struct(
            F.size(f).alias("n"),
            cols[0].alias("ticker"),
            *[nullify_markers(c).alias(n) for c, n in zip(cols[1:], schemas.STOCK_TEXT_COLUMNS)],
        )

    parsed = _parse_once(_data_lines(feed, "stocks_"), split_csv("text"), build)
    return parsed.where(F.col("n") == 5).select("file", "line_no", *schemas.STOCK_COLUMNS)


def read_merged_files(feed: DataFrame) -> DataFrame:
    """Typed rows from ``merged_*`` files: exactly 12 ';' fields (CSV-style quoting), close a
    number and date valid; other numbers parse or become null; empty text becomes null."""
    lines = with_text(lines_of_kind(feed, "merged_")).where(
        (F.col("text") != "") & ~F.col("text").startswith("ticker;")
    )
    return _merged_rows(_parse_once(lines, split_csv("text", ";"), lambda f: F.struct(f.alias("fields"))))


def merged_rows(classified: DataFrame) -> DataFrame:
    """The rows of ``read_merged_files`` from classified lines."""
    return _merged_rows(classified.where((F.col("kind") == "merged") & (F.col("status") == "data")))


def _merged_rows(split: DataFrame) -> DataFrame:
    fields = F.col("fields")
    typed = _price_fields(fields)
    text = {name: _empty_null(F.get(fields, i)) for i, name in enumerate(schemas.STOCK_TEXT_COLUMNS, 8)}
    return (
        split.where(F.size(fields) == 12)
        .select(
            "file",
            "line_no",
            _empty_null(typed["ticker"]).alias("ticker"),
            *[typed[name].alias(name) for name in (*PRICE_NUMBERS, "volume", "date")],
            F.year(typed["date"]).alias("year"),
            *[value.alias(name) for name, value in text.items()],
        )
        .where(F.col("close").isNotNull() & F.col("date").isNotNull())
    )


def split_mixed_feed(feed: DataFrame) -> DataFrame:
    """Lines of ``mixed_*`` files split CSV-style: 5 fields are a company line, 8 a price
    line; empty lines, lines starting with 'ticker' and other field counts are dropped."""
    lines = with_text(lines_of_kind(feed, "mixed_")).where(
        (F.col("text") != "") & ~F.col("text").startswith("ticker")
    )
    parsed = _parse_once(lines, split_csv("text"), lambda f: F.struct(f.alias("fields")))
    kind = F.when(F.size("fields") == 5, F.lit("stock")).when(F.size("fields") == 8, F.lit("price"))
    return (
        parsed.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("file", "line_no", "kind", F.get(F.col("fields"), 0).alias("ticker"), "fields")
    )


def mixed_feed_name_join(feed: DataFrame) -> DataFrame:
    """Each valid price line of the mixed files with its company name: the smallest
    non-empty name over the ticker's company lines in all mixed files.  A price line needs
    numeric close, low and high, an integer volume and a valid yyyy-MM-dd date."""
    split = split_mixed_feed(feed)
    f = F.col("fields")
    names = (
        split.where(F.col("kind") == "stock")
        .select("ticker", F.get(f, 2).alias("name"))
        .where(F.col("name") != "")
        .groupBy("ticker")
        .agg(F.min("name").alias("name"))
    )
    typed = _price_fields(f)
    prices = split.where(F.col("kind") == "price").select(
        "ticker",
        typed["date"].alias("date"),
        typed["close"].alias("close"),
        typed["low"].alias("low"),
        typed["high"].alias("high"),
        typed["volume"].alias("volume"),
    )
    prices = prices.where(
        F.col("close").isNotNull()
        & F.col("low").isNotNull()
        & F.col("high").isNotNull()
        & F.col("volume").isNotNull()
        & F.col("date").isNotNull()
    )
    return prices.join(names, "ticker").select(
        "ticker", "name", "date", "close", "low", "high", "volume"
    )


def positional_merged_fields(feed: DataFrame) -> DataFrame:
    """Fields picked by position from raw ``merged_*`` lines, split on every ';' without
    quote handling or trimming.  Each file's first line and lines equal to the header are
    skipped; a line is kept with at least 12 fields, a numeric third field and an eighth
    field starting with four digits.  'NaN' and 'inf' are numbers here (see ``parse_float``)."""
    lines = lines_of_kind(feed, "merged_").where(
        (F.col("line_no") != 1) & (F.col("line") != schemas.MERGED_HEADER)
    )
    f = split_plain(F.col("line"), ";")
    parsed = lines.withColumn("f", f)
    close = parse_float(F.get(F.col("f"), 2))
    date_text = F.get(F.col("f"), 7)
    kept = parsed.where(
        (F.size("f") >= 12) & close.isNotNull() & date_text.rlike("^[0-9]{4}")
    )
    return kept.select(
        "file",
        "line_no",
        F.get(F.col("f"), 0).alias("ticker"),
        date_text.alias("date_text"),
        F.substring(date_text, 1, 4).cast("int").alias("year"),
        close.alias("close"),
        F.get(F.col("f"), 9).alias("name"),
        F.get(F.col("f"), 10).alias("sector"),
        F.get(F.col("f"), 11).alias("industry"),
    )


def classify_lines(feed: DataFrame) -> DataFrame:
    """Every delivered line with its file ``kind`` (prices, stocks, merged, mixed), its
    ``status`` ('blank', 'header' or 'data'), its ``fields`` and, for data lines that are not a
    valid row of their kind, the first ``reason``: 'field_count', 'bad_number' or 'bad_date'.

    Lines are trimmed of spaces, a trailing carriage return and a leading byte-order mark,
    and split CSV-style once.  Company lines fail only on field count; mixed files accept
    5-field company lines and 8-field price lines.
    """
    kind = F.regexp_extract("file", r"^([a-z]+)_", 1)
    lines = with_text(feed).withColumn("kind", kind)
    status = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(is_header(F.col("text")), F.lit("header"))
        .otherwise(F.lit("data"))
    )
    split = F.when(F.col("kind") == "merged", split_csv("text", ";")).otherwise(split_csv("text"))

    def build(f: Column) -> Column:
        n = F.size(f)
        reason = (
            F.when(F.col("kind") == "prices", _price_problem(f, 8))
            .when(F.col("kind") == "stocks", F.when(n != 5, F.lit("field_count")))
            .when(F.col("kind") == "merged", _price_problem(f, 12))
            .when(
                F.col("kind") == "mixed",
                F.when(n == 5, F.lit(None).cast("string")).otherwise(_price_problem(f, 8)),
            )
            .otherwise(F.lit("unknown_kind"))
        )
        return F.struct(f.alias("fields"), reason.alias("reason"))

    parsed = _parse_once(lines.withColumn("status", status), split, build)
    reason = F.when(F.col("status") == "data", F.col("reason"))
    return parsed.select("line_id", "file", "line_no", "line", "kind", "status", "fields", reason.alias("reason"))


def valid_bars(classified: DataFrame) -> DataFrame:
    """(line_id, bar) of the valid price lines among classified ones, mixed files included."""
    fields = F.col("fields")
    typed = _price_fields(fields)
    return classified.where(
        F.col("kind").isin("prices", "mixed") & (F.col("status") == "data") & F.col("reason").isNull() & (F.size(fields) == 8)
    ).select("line_id", *[typed[name].alias(name) for name in schemas.PRICE_COLUMNS])


def valid_companies(classified: DataFrame) -> DataFrame:
    """The company lines among classified ones, mixed files included, with missing markers nulled."""
    fields = F.col("fields")
    return classified.where(
        F.col("kind").isin("stocks", "mixed") & (F.col("status") == "data") & (F.size(fields) == 5)
    ).select(
        "file", "line_no", F.get(fields, 0).alias("ticker"),
        *[nullify_markers(F.get(fields, i)).alias(name) for i, name in enumerate(schemas.STOCK_TEXT_COLUMNS, 1)],
    )


def quarantine_malformed_lines(feed: DataFrame) -> DataFrame:
    """Every data line that is not a valid row of its file kind, with the first reason:
    'field_count', 'bad_number' or 'bad_date' (see ``classify_lines``).  Headers and blank
    lines are not data and are not listed."""
    return malformed(classify_lines(feed))


def malformed(classified: DataFrame) -> DataFrame:
    """The lines with a reason among classified ones."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file", "line_no", "line", "reason")


def delivered_file_counts(feed: DataFrame) -> DataFrame:
    """Per delivered file: its kind, lines, blank lines, header lines, valid data lines and
    quarantined data lines, the latter split by reason."""
    return file_counts(classify_lines(feed))


def file_counts(classified: DataFrame) -> DataFrame:
    """The counts of ``delivered_file_counts`` from classified lines."""
    data = F.col("status") == "data"
    return classified.groupBy("file", "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "blank").alias("blank"),
        F.count_if(F.col("status") == "header").alias("headers"),
        F.count_if(data & F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        F.count_if(F.col("reason") == "field_count").alias("field_count"),
        F.count_if(F.col("reason") == "bad_number").alias("bad_number"),
        F.count_if(F.col("reason") == "bad_date").alias("bad_date"),
    )
