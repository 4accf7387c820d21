"""Marketplace settlement analytics on Spark.

The package turns settlement workbooks from online marketplaces into daily
net income per store, keeps a multi-tenant register of store accounts, and
computes time series and period-over-period comparisons of income, visitors,
orders and sales. Every operator is a function from DataFrames to a
DataFrame, so one job serves all tenants at once.

Layout:

* ``sources``    reading stored tables with declared schemas, decoding xlsx
                 workbooks, writing report exports.
* ``functions``  column expressions: text coercion, calendar arithmetic,
                 display formatting.
* ``operators``  relational building blocks: comparisons, series, browsing,
                 settlement decoding, register maintenance, data checks.
* ``plans``      whole jobs over a folder of tables, as a scheduler runs them.
* ``streaming``  the continuous settlement load.
"""

__version__ = "0.1.0"
