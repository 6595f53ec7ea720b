"""retailscope: audit, clean and report on raw retail sales tables with Spark.

The library works on three raw inputs, each held as text exactly as it left
its source system:

* mall invoices (one row per invoice line, exported by shopping malls),
* store order lines (one row per line of the store's order export),
* web order CSV lines (raw lines of the web shop's order files).

For each input it offers the same layers:

* ``retailscope.functions``: column expressions (strict parsers, title case,
  CSV record splitting, decimal rounding helpers);
* ``retailscope.sources``: readers and writers (Parquet tables, CSV files);
* ``retailscope.operators``: ``DataFrame -> DataFrame`` building blocks
  (typing, audits, removals, grouped reports, statistics, customer tiers,
  raw-value validation);
* ``retailscope.plans``: the cleaning jobs and named reports for each input;
* ``retailscope.streaming``: incremental ingest of landing web order files.

Everything is expressed with Spark's own DataFrame expressions, so the same
code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
