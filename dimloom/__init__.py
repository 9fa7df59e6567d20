"""dimloom: a telecom star-schema warehouse built from Spark DataFrame jobs.

Raw operator feeds (CRM customers, plan assignments, invoices, call detail
records and the two catalogues) are staged, cleansed and loaded into a
Kimball star schema: a type 2 customer dimension, plan and service
dimensions, a plan-assignment bridge, an invoice fact and a daily usage fact.
KPIs, data-quality checks and load-test generators are built on top.

Every job is a plain function from DataFrames to a DataFrame; only
:mod:`dimloom.sources` and :mod:`dimloom.plans.warehouse` touch storage.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
