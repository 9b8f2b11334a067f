"""stockmart: a retail inventory and purchasing data mart built on Apache Spark.

The package turns raw extracts of a liquor retailer (price lists, purchase
lines, invoices, daily sales and stock counts) into typed base tables, keeps
type-2 history of products and stores, builds date, product, store and vendor
dimensions, computes the daily stock balance and vendor performance facts, and
checks the result with data-quality assertions.

Layout:

* ``functions``  column expressions (cleaning, parsing, keys)
* ``operators``  reusable DataFrame operators (numbering, history, checks)
* ``sources``    reading extracts and CSV files, table storage
* ``plans``      the table jobs: loads, history, dimensions, facts, reports
* ``streaming``  Structured Streaming versions of the ingest and facts
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
