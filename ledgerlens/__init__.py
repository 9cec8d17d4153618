"""ledgerlens: review VAT transaction ledgers at scale with Spark.

Modules:
    schema      canonical columns, heading aliases, reader tokens, rule stages, labels
    functions   column expressions for raw cells (missing, numeric, decimal, dates)
    sources     input tables and raw uploaded files
    operators   the review's building blocks as DataFrame transformations
    plans       one review run (``ReviewRun``), the report queries and batch jobs
    streaming   Structured Streaming jobs for arriving lines and decisions
"""

__version__ = "0.1.0"
