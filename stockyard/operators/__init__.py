"""Operators: functions from DataFrames to a DataFrame (cleaning, joins, roll-ups, yearly,
industry and trend reports, profiling, quality checks, ordering, incremental stores)."""
