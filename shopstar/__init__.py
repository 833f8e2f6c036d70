"""shopstar: a Spark-native sales warehouse for many web shops.

The package stages per-shop order and order-line extracts, builds a star
schema (shop, calendar and product dimensions with order and line facts),
computes KPI views in exact decimal arithmetic and checks every refresh.

Layout:
    functions/  column expressions (code normalization, status buckets,
                calendar fields, exact ratios, text patterns)
    sources/    readers and writers (extract tables, raw CSV export lines,
                JDBC extracts, CSV export, versioned table publishing)
    operators/  DataFrame -> DataFrame building blocks (staging, dimensions,
                facts, metrics, checks, profiling, analytics)
    plans/      named jobs that read the extract tables of a folder and
                return one result DataFrame each
    streaming/  Structured Streaming versions of staging and daily KPIs
"""

__version__ = "0.1.0"
