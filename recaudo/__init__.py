"""Debt-collections analytics on Spark.

The package cleans raw collections extracts (obligations, payments and
phones), joins them into one enriched table per obligation row, derives the
business columns a collections team works with (customer balance,
delinquency bands, minimum-payment compliance, agreement status) and trains
a payment-propensity baseline with Spark MLlib.

Layout:

* ``functions`` - column expressions for the business rules (amount parsing,
  key canonicalisation, text folding, phone validation, bands).
* ``sources`` - readers and writers: project tables, delimited extracts and
  delivered text files held as lines.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (payments,
  phones, customer portfolio, audits, model steps, metrics).
* ``plans`` - end-to-end jobs: enrichment, propensity model, per-delivery
  enrichment and the reporting queries.
* ``streaming`` - Structured Streaming versions of the payment jobs.

Importing the package does no I/O and starts no Spark session.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
