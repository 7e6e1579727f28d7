"""Runnable jobs over the sales tables: each takes a SparkSession and the tables' folder."""
