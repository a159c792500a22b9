"""Table-based jobs: catalog tables rebuilt by rerun, and year-partitioned statistics."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from stockyard import schemas
from stockyard.operators import yearly
from stockyard.operators.incremental import YearPartitionedStore
from stockyard.session import new_run_dir
from stockyard.sources import catalog
from stockyard.sources.tables import read_prices, read_stocks

YEARLY_RESULTS_SCHEMA = "ticker STRING, name STRING, year INT, percent_change DOUBLE, min_price DOUBLE, max_price DOUBLE, avg_volume DOUBLE"


def build_yearly_stats_tables(spark: SparkSession, prices: DataFrame, stocks: DataFrame, database: str) -> DataFrame:
    """Rebuild the yearly statistics tables in ``database`` and return the results table.

    Steps: drop the tables if present; declare typed ``stocks`` and ``prices`` tables and
    load the inputs into them; store ``prices_with_year`` (prices plus their calendar
    year); declare the ``yearly_stock_stats`` results table and insert the statistics,
    ordered by ticker and year.  Running it again gives the same table contents.
    """
    names = {t: f"`{database}`.{t}" for t in ("stocks", "prices", "prices_with_year", "yearly_stock_stats")}
    for t in names.values():
        catalog.drop_table(spark, t)
    catalog.create_typed_table(spark, names["stocks"], schemas.STOCKS)
    catalog.create_typed_table(spark, names["prices"], schemas.PRICES)
    catalog.load_into_table(stocks.select(*schemas.STOCK_COLUMNS), names["stocks"])
    catalog.load_into_table(prices.select(*schemas.PRICE_COLUMNS), names["prices"])
    with_year = catalog.sql_over_views(
        spark,
        "SELECT ticker, open, close, adj_close, low, high, volume, date, year(date) AS year FROM loaded_prices",
        loaded_prices=spark.table(names["prices"]),
    )
    catalog.create_table_as(with_year, names["prices_with_year"])
    spark.sql(f"CREATE TABLE {names['yearly_stock_stats']} ({YEARLY_RESULTS_SCHEMA}) USING parquet")
    stats = yearly.yearly_stock_stats(
        spark.table(names["prices_with_year"]).drop("year"), spark.table(names["stocks"])
    )
    catalog.insert_select(stats, names["yearly_stock_stats"])
    return spark.table(names["yearly_stock_stats"])


def yearly_stats_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly statistics built through catalog tables in a database of this run; returns the
    results table."""
    run_dir = new_run_dir(spark, "catalog_tables")
    database = f"stockyard_{uuid.uuid4().hex[:10]}"
    catalog.create_database(spark, database, f"{run_dir}/{database}.db")
    prices, stocks = read_prices(spark, data_dir), read_stocks(spark, data_dir)
    return build_yearly_stats_tables(spark, prices, stocks, database)


def yearly_stats_by_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly statistics kept in a year-partitioned store: the price table is added as one
    delivery batch and the stored statistics are returned."""
    store = YearPartitionedStore(
        spark, new_run_dir(spark, "yearly_partitions"), read_stocks(spark, data_dir), reports=("yearly_stats",)
    )
    prices = read_prices(spark, data_dir)
    store.add_batch(prices, "prices")
    return store.yearly_stats().orderBy("ticker", "year")
