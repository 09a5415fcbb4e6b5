"""Churn, retention and recurring-revenue analytics on Spark.

The library turns a raw subscription ledger (sign-ups, upgrades, reductions and
cancellations) into a clean ledger, a one-row-per-customer summary and a set of
retention, churn and revenue reports.  Every operator is a function from
DataFrame to DataFrame built from Spark's own expressions, so Catalyst plans the
whole chain and it runs unchanged from a laptop to a large cluster.

Modules:

- ``churnwise.sources``    reading and writing ledgers, fixes, price lists and tables
- ``churnwise.functions``  shared column expressions (date parsing, title case, rates)
- ``churnwise.operators``  cleaning, audits, customer model, reports and analytics
- ``churnwise.plans``      batch jobs that read a data folder and run whole pipelines
- ``churnwise.streaming``  Structured Streaming jobs over the arriving ledger
"""

__version__ = "0.1.0"
