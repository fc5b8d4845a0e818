"""Mortgage performance analytics on Apache Spark.

The library reads the two agencies' raw origination and monthly servicing
files, conforms them into one loan / loan-month data model, enriches loans
with house price indexes and market rates, reports balance-weighted default
rates, and fits a Cox proportional hazards model of default, all as
DataFrame and Spark SQL jobs.

Layout:

* ``sources``    raw table readers with explicit schemas, delimited-file
                 layouts, batch naming, writers and data-quality checks
* ``functions``  reusable Column expressions (dates, bands, weighted means,
                 rate conversions)
* ``operators``  building blocks: conforming, loan histories, parties,
                 house price indexes, enrichment, geography, survival model
* ``plans``      table builders and reports composed from the operators,
                 plus the whole load / refresh / model jobs
* ``streaming``  Structured Streaming versions of the incremental tables
* ``queries``    one function per named query, taking (spark, folder)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
