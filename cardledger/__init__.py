"""cardledger: load card-payment settlement reports into a merchant / batch /
transaction ledger and report on it, with Spark DataFrames.

Modules:

* ``sources``    – the received files (``report_files`` / ``report_lines``), raw
                   delimited files on disk, the stored ledger tables and JDBC export.
* ``functions``  – column expressions: quote-aware record splitting, value checks.
* ``operators``  – DataFrame-to-DataFrame steps: header binding, conforming,
                   extraction, merging, id assignment, reports, audits, estimates.
* ``plans``      – the import planner and the import jobs that write the ledger.
* ``streaming``  – Structured Streaming imports and running totals.
* ``jobs``       – one ``(spark, tables_dir) -> DataFrame`` function per query.
"""

__version__ = "0.1.0"
