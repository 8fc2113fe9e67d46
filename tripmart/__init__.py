"""tripmart: a monthly taxi-trip warehouse built on Spark DataFrames.

The library turns a month of raw meter records and a zone reference list into a
validated star schema (one trip fact, five dimensions), checks its integrity,
publishes it, and answers revenue, demand, duration and route questions over it.

Sub-packages:

- ``sources``   readers for raw trip and zone files, table sinks, catalog and JDBC export
- ``functions`` column expressions (calendar parts, exact money rounding, currency text)
- ``operators`` generic DataFrame operators (cleaning rules, period detection, dense keys,
                bounded broadcast lookups, duplicates, integrity checks)
- ``plans``     the warehouse jobs and analytical queries built from those operators
- ``streaming`` Structured Streaming ingestion, staging and running aggregates
"""

__version__ = "0.1.0"
