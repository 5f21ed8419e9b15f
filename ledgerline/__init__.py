"""ledgerline: a Spark-native toolkit for loading raw retail-banking feeds
into validated lakehouse tables.

Layers:

* ``ledgerline.sources``   - readers, sinks, landing manifests and lake listings
* ``ledgerline.functions`` - column-level cleaning and parsing expressions
* ``ledgerline.operators`` - DataFrame operators: rule splits, dedup, merges,
  type-2 history, joins, ranking, quality checks and profiling
* ``ledgerline.plans``     - the banking jobs: bronze, silver, gold, audits,
  analytics and the end-to-end batch run
* ``ledgerline.streaming`` - Structured Streaming versions of the transaction load
"""

__version__ = "0.1.0"
