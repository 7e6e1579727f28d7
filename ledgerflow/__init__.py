"""ledgerflow: a Spark-native pipeline and analytics library for sales transactions.

The library takes raw sales exports through four stages, each a Spark job:

* prepare  - read CSV exports, parse event times strictly, sort oldest first;
* publish  - turn every row into a keyed JSON message on a topic folder;
* ingest   - a Structured Streaming query that validates messages and lands
             accepted payloads as JSON lines in year/month/day folders;
* curate   - deduplicate and clean the landing zone, add discount and
             calendar columns, and write a year/month partitioned Parquet table.

On top of the curated sales it offers reports (daily, monthly, category,
customer, time-series, sketches and models), written with the DataFrame API so
that Catalyst plans them and they scale with the cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
