"""Reading and storing data: Parquet and CSV inputs, named tables, views and scratch space."""
