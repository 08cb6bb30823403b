"""benchlake: M&A valuation benchmarks as Spark jobs.

Dated snapshot documents of published valuation multiples are landed, flattened
into long cells, scored against quality rules, upserted into a canonical table,
pivoted into benchmark tables and loaded into a star schema with reporting views.
Every step is a DataFrame-to-DataFrame function; jobs in ``benchlake.plans``
compose them over a folder of Parquet tables.
"""

__version__ = "0.1.0"
