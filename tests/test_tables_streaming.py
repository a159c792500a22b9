import datetime
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import approx_equal_rows, duck, rows_of
from stockyard import schemas
from stockyard.operators import daily_rows, industry, yearly
from stockyard.operators.incremental import YearPartitionedStore
from stockyard.plans import cleaning as plans
from stockyard.plans import tables as table_jobs
from stockyard.sources import feed
from stockyard.sources.files import read_text_fields
from stockyard.sources.tables import read_feed_lines, read_prices, read_stocks
from stockyard.streaming import jobs


@pytest.mark.parametrize(
    "job,sql",
    [
        (plans.classified_stocks, plans.CLASSIFIED_STOCKS_SQL),
        (plans.prepare_merged_dataset, plans.PREPARE_MERGED_DATASET_SQL),
        (plans.merged_csv_round_trip, plans.PREPARE_MERGED_DATASET_SQL),
        (plans.ticker_names, plans.TICKER_NAMES_SQL),
        (plans.daily_year_endpoints, plans.DAILY_YEAR_ENDPOINTS_SQL),
        (plans.daily_ytd_change, plans.DAILY_YTD_CHANGE_SQL),
        (plans.prices_with_year, plans.PRICES_WITH_YEAR_SQL),
        (plans.trading_day_number, plans.TRADING_DAY_NUMBER_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_jobs_match_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = rows_of(job(spark, data_dir))
    want = duck(data_dir).execute(sql).fetchall()
    approx_equal_rows(got, want, tol=0.0)


def test_range_stats_json(spark, sf01):
    got = rows_of(plans.yearly_range_stats(spark, sf01))
    want = duck(sf01).execute(plans.YEARLY_RANGE_STATS_SQL).fetchall()
    approx_equal_rows(got, want, tol=0.0)


def test_trading_day_numbers(spark, data_root):
    out = plans.trading_day_number(spark, os.path.join(data_root, "odd")).collect()
    by = {}
    for r in out:
        by.setdefault((r.ticker, r.year), []).append((r.day_number, r.date))
    assert sum(len(v) for v in by.values()) == read_prices(spark, os.path.join(data_root, "odd")).count()
    for v in by.values():
        v.sort()
        assert [n for n, _ in v] == list(range(1, len(v) + 1))
        assert [d for _, d in v] == sorted(d for _, d in v)


def test_dedup_view_one_row_per_day(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = plans.hot_ticker_dedup_view(spark, d)
    keys = out.groupBy("ticker", "date").count().where("count > 1").count()
    assert keys == 0
    assert out.agg(F.sum("deliveries")).first()[0] == read_prices(spark, d).count()


def test_dedup_view_takes_the_later_delivery(spark, tmp_path):
    # Made-up prices of one day, delivered twice; the later file sorts first by name.
    folder = tmp_path / "prices.parquet"
    folder.mkdir()
    for name, close, stored_at in (("b", 10.0, 1_000), ("a", 11.0, 2_000)):
        source = str(tmp_path / name)
        row = [("AAA", 1.0, close, 1.0, 1.0, 1.0, 5, datetime.date(2015, 1, 2))]
        spark.createDataFrame(row, schemas.PRICES).coalesce(1).write.parquet(source)
        (part,) = (tmp_path / name).glob("part-*.parquet")
        target = folder / f"{name}.parquet"
        target.write_bytes(part.read_bytes())
        os.utime(target, (stored_at, stored_at))
    (found,) = plans.hot_ticker_dedup_view(spark, str(tmp_path)).collect()
    assert (found["close"], found["deliveries"]) == (11.0, 2)


def test_text_fields_with_a_pattern_character(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a|b|c\nd||\n")
    fields = read_text_fields(spark, str(tmp_path / "lines.txt"), "|", {"first": 0, "last": 2})
    assert sorted(map(tuple, fields.collect())) == [("a", "c"), ("d", "")]


@pytest.mark.parametrize("job", [daily_rows.daily_year_endpoints, daily_rows.daily_ytd_change])
def test_rows_of_a_hot_ticker_year_are_not_shuffled(spark, job):
    # Made-up prices, nine tenths of them in one ticker-year.
    prices = spark.range(20_000).select(
        F.when(F.col("id") % 10 > 0, "HOT").otherwise(F.concat(F.lit("T"), F.col("id") % 97)).alias("ticker"),
        *(F.lit(1.0 + k).alias(c) for k, c in enumerate(["open", "close", "adj_close", "low", "high"])),
        F.lit(5).cast("long").alias("volume"),
        F.date_add(F.lit(datetime.date(2015, 1, 1)), (F.col("id") % 300).cast("int")).alias("date"),
    )
    plan = job(prices)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_catalog_tables_rerun(spark, sf001):
    got = rows_of(table_jobs.yearly_stats_catalog_tables(spark, sf001))
    want = rows_of(yearly.yearly_stock_stats(read_prices(spark, sf001), read_stocks(spark, sf001)))
    approx_equal_rows(got, want, tol=0.0)


def _batches(spark, data_dir, n):
    """The price table cut into ``n`` arrival batches by row position in the file."""
    p = spark.read.schema(schemas.PRICES).parquet(os.path.join(data_dir, "prices.parquet"))
    p = p.withColumn("_pos", F.col("_metadata.row_index"))
    total = p.count()
    edges = [total * i // n for i in range(n + 1)]
    return [p.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos") for lo, hi in zip(edges, edges[1:])]


def test_year_partitioned_store_batches_and_rerun(spark, sf001):
    stocks = read_stocks(spark, sf001)
    store = YearPartitionedStore(spark, tempfile.mkdtemp(prefix="store-"), stocks)
    batches = _batches(spark, sf001, 3)
    for i, b in enumerate(batches):
        store.add_batch(b, f"b{i}")
    before = sorted(rows_of(store.yearly_stats()))
    store.add_batch(batches[1], "b1")  # rerun of one batch: no change
    assert sorted(rows_of(store.yearly_stats())) == before
    prices = read_prices(spark, sf001)
    approx_equal_rows(before, rows_of(yearly.yearly_stock_stats(prices, stocks)), tol=0.0)
    approx_equal_rows(rows_of(store.industry_report()),
                      rows_of(industry.industry_yearly_report(prices, stocks)), tol=1e-9)


def test_late_rows_update_old_years(spark):
    # Company and price rows made up for the test.
    stocks = spark.createDataFrame([("A", "NYSE", "A CO", "S", "I")], schemas.STOCKS)
    def row(d, c):
        return ("A", c, c, c, c, c, 10, d)

    early = spark.createDataFrame([row(datetime.date(2001, 1, 2), 10.0), row(datetime.date(2001, 6, 1), 11.0)], schemas.PRICES)
    late = spark.createDataFrame([row(datetime.date(2001, 12, 31), 20.0)], schemas.PRICES)
    store = YearPartitionedStore(spark, tempfile.mkdtemp(prefix="store-"), stocks)
    store.add_batch(early, "1")
    store.add_batch(spark.createDataFrame([row(datetime.date(2005, 3, 1), 5.0)], schemas.PRICES), "2")
    store.add_batch(late, "3")
    got = {r.year: r.percent_change for r in store.yearly_stats().collect()}
    assert got == {2001: 100.0, 2005: 0.0}


def test_corrected_batch_leaves_no_rows_of_years_it_dropped(spark):
    # Company and price rows made up for the test.
    stocks = spark.createDataFrame([("A", "NYSE", "A CO", "S", "I")], schemas.STOCKS)

    def rows(*days):
        return spark.createDataFrame([("A", 5.0, 5.0, 5.0, 5.0, 5.0, 10, day) for day in days], schemas.PRICES)

    store = YearPartitionedStore(spark, tempfile.mkdtemp(prefix="store-"), stocks)
    store.add_batch(rows(datetime.date(2001, 3, 1), datetime.date(2002, 3, 1)), "1")
    store.add_batch(rows(datetime.date(2003, 3, 1)), "2")
    store.add_batch(rows(datetime.date(2002, 3, 4)), "1")
    assert [r.year for r in store.yearly_stats().orderBy("year").collect()] == [2002, 2003]
    assert [r.year for r in store.industry_report().orderBy("year").collect()] == [2002, 2003]
    days = [r.date for r in store.daily_activity().orderBy("date").collect()]
    assert days == [datetime.date(2002, 3, 4), datetime.date(2003, 3, 1)]


def test_merged_batches_keep_reads_few_and_can_be_corrected(spark):
    stocks = spark.createDataFrame([("A", "NYSE", "ONE", "S", "I")], schemas.STOCKS)

    def rows(day, *closes):
        dates = [datetime.date(2001, 1, day), datetime.date(2002, 1, day)]
        return spark.createDataFrame([("A", None, c, None, c, c, 10, d) for c, d in zip(closes, dates)], schemas.PRICES)

    store = YearPartitionedStore(spark, tempfile.mkdtemp(prefix="store-"), stocks, merge_after=3)

    def figures():
        days = {r.date: r.rows for r in store.daily_activity().collect()}
        return {r.year: (r.percent_change, r.max_price) for r in store.yearly_stats().collect()}, days

    for day in range(1, 6):
        store.add_batch(rows(day, float(day), 5.0), str(day))
        for parts in (store.bars, store.activity):
            unmerged = parts._unmerged(parts._held([2001]), [2001])
            assert unmerged.select("batch").distinct().count() == day % 3
    stats, days = figures()
    assert stats == {2001: (400.0, 5.0), 2002: (0.0, 5.0)}
    assert len(days) == 10 and set(days.values()) == {1}
    store.add_batch(rows(1, 2.0), "1")  # merged before; the new version has no row in 2002
    stats, days = figures()
    assert stats == {2001: (150.0, 5.0), 2002: (0.0, 5.0)}
    assert len(days) == 9 and set(days.values()) == {1}
    store.add_batch(rows(9, 9.0, 10.0), "late")
    assert figures()[0] == {2001: (350.0, 9.0), 2002: (100.0, 10.0)}


def _chunked_copy(spark, src, name, n):
    """Write ``name`` of ``src`` as ``n`` folders of Parquet files in arrival order, and
    return a glob naming them (a stream source that yields one folder per trigger)."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet")).withColumn("_pos", F.col("_metadata.row_index"))
    total = df.count()
    for i in range(n):
        lo, hi = total * i // n, total * (i + 1) // n
        part = df.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos")
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return os.path.join(folder, "part*")


def test_streaming_reports_equal_batch(spark, sf001):
    src = _chunked_copy(spark, sf001, "prices", 4)
    stocks = read_stocks(spark, sf001)
    run = tempfile.mkdtemp(prefix="stream-run-")
    for _ in range(2):  # second start resumes from the checkpoint and finds nothing new
        store = jobs.maintain_reports(
            spark, jobs.price_stream(spark, src, "*.parquet", 1), stocks, f"{run}/store", f"{run}/ck",
            YearPartitionedStore.REPORTS)
    prices = read_prices(spark, sf001)
    approx_equal_rows(rows_of(store.yearly_stats()), rows_of(yearly.yearly_stock_stats(prices, stocks)), tol=0.0)
    approx_equal_rows(rows_of(store.industry_report()), rows_of(industry.industry_yearly_report(prices, stocks)))
    want = duck(sf001).execute(
        "SELECT date, count(DISTINCT ticker), count(*), sum(volume)::BIGINT FROM prices GROUP BY date").fetchall()
    approx_equal_rows(rows_of(store.daily_activity()), want, tol=0.0)


def test_streaming_ingest_equals_batch_reader(spark, sf01):
    src = _chunked_copy(spark, sf01, "feed_lines", 3)
    run = tempfile.mkdtemp(prefix="stream-ingest-")
    for _ in range(2):
        jobs.ingest_price_lines(spark, jobs.line_stream(spark, src, "*.parquet", 1), f"{run}/t", f"{run}/ck")
    got = spark.read.parquet(f"{run}/t/prices").drop("batch")
    want = feed.read_price_files(read_feed_lines(spark, sf01), with_line_id=True)
    assert sorted(rows_of(got)) == sorted(rows_of(want))
    bad = spark.read.parquet(f"{run}/t/quarantine").count()
    assert bad == feed.quarantine_malformed_lines(feed.lines_of_kind(read_feed_lines(spark, sf01), "prices_")).count()


def test_trading_day_number_with_many_copies(spark):
    """Copies of one row are numbered consecutively, other rows continue."""
    from stockyard.operators import daily_rows

    d1, d2 = datetime.date(2003, 1, 2), datetime.date(2003, 1, 3)
    rows = [("A", 1.0, 2.0, 2.0, 1.0, 2.0, 5, d1)] * 25 + [("A", 1.0, None, 2.0, 1.0, 2.0, 5, d1),
                                                           ("A", 1.0, 3.0, 3.0, 1.0, 3.0, 5, d2)]
    df = spark.createDataFrame(rows, schemas.PRICES)
    out = daily_rows.trading_day_number(df.repartition(5)).collect()
    nums = sorted((r.day_number, r.date, r.close) for r in out)
    assert [n for n, _, _ in nums] == list(range(1, 28))
    assert nums[0][2] is None and nums[-1][1] == d2


def test_streaming_jobs_read_folder_tables(spark, sf001):
    """The streaming jobs accept tables that are folders of Parquet files or single files."""
    from stockyard.plans import streaming as stream_jobs

    folder = tempfile.mkdtemp(prefix="folder-tables-")
    for t in ("prices", "stocks", "feed_lines"):
        spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).repartition(3).write.parquet(f"{folder}/{t}.parquet")
    want = rows_of(yearly.yearly_stock_stats(read_prices(spark, sf001), read_stocks(spark, sf001)))
    for source in (folder, sf001):
        approx_equal_rows(rows_of(stream_jobs.streaming_yearly_stats(spark, source)), want, tol=0.0)
    assert stream_jobs.streaming_price_ingest(spark, folder).count() == feed.read_price_files(read_feed_lines(spark, sf001)).count()


def test_store_rewrites_only_touched_years(spark):
    # Company and price rows made up for the test.
    stocks = spark.createDataFrame([("A", "NYSE", "A CO", "S", "I")], schemas.STOCKS)

    def rows(day, close):
        return spark.createDataFrame([("A", close, close, close, close, close, 10, day)], schemas.PRICES)

    root = tempfile.mkdtemp(prefix="store-")
    store = YearPartitionedStore(spark, root, stocks, reports=("yearly_stats",))
    store.add_batch(rows(datetime.date(2001, 3, 1), 10.0).unionByName(rows(datetime.date(2002, 3, 1), 5.0)), "1")

    def files(year):
        folder = os.path.join(root, "yearly_stats", f"year={year}")
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    before_2001, before_2002 = files(2001), files(2002)
    store.add_batch(rows(datetime.date(2002, 9, 1), 6.0), "2")
    assert files(2001) == before_2001
    assert files(2002) != before_2002
    got = {r.year: r.percent_change for r in store.yearly_stats().collect()}
    assert got == {2001: 0.0, 2002: 20.0}


def test_stream_stopped_inside_a_batch_counts_every_row_once(spark, sf001, monkeypatch):
    src = _chunked_copy(spark, sf001, "prices", 3)
    stocks = read_stocks(spark, sf001)
    run = tempfile.mkdtemp(prefix="stream-stop-")

    def start():
        stream = jobs.price_stream(spark, src, "*.parquet", 1)
        return jobs.maintain_reports(spark, stream, stocks, f"{run}/store", f"{run}/ck", ("yearly_stats",))

    add_batch = YearPartitionedStore.add_batch

    def stopped(store, prices, batch_id):
        add_batch(store, prices, batch_id)
        if batch_id == "stream-1":
            raise RuntimeError("stopped before the batch was marked as done")

    with monkeypatch.context() as patch:
        patch.setattr(YearPartitionedStore, "add_batch", stopped)
        with pytest.raises(StreamingQueryException):
            start()
    want = yearly.yearly_stock_stats(read_prices(spark, sf001), stocks)
    approx_equal_rows(rows_of(start().yearly_stats()), rows_of(want), tol=0.0)
