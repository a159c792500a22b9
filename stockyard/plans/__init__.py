"""Jobs: each takes a SparkSession and a data folder holding the prices, stocks and
feed_lines tables, and returns its result as a DataFrame."""
