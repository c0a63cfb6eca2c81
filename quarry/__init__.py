"""quarry: batch and streaming reports over delimited business records, built on Spark.

The library cleans hotel listings, summarises music plays, sales orders, a web-visit log,
free text and a student roster. Every job is a Spark DataFrame plan: Column expressions,
grouped aggregates, joins and windows that Catalyst optimises and Spark distributes.

Layout:
  quarry.functions  Column builders: exact numerals, exact percentages, recoding, tokens.
  quarry.operators  Reusable DataFrame -> DataFrame steps: cleaning, aggregates, ranking,
                    latest-row merges, running maxima, reuse (cache/persist/checkpoint).
  quarry.sources    Readers and writers: Parquet tables, text, CSV, JDBC, catalog listing.
  quarry.plans      The jobs, one module per subject area, each runnable on a data folder.
  quarry.streaming  Structured Streaming versions of the jobs that must run continuously.
"""

__version__ = "0.1.0"
