"""``DataFrame -> DataFrame`` building blocks.

* ``casting``: typing raw text columns and derived columns;
* ``predicates``: row predicates shared by audits and removals;
* ``audits``: list offending rows or keys without changing anything;
* ``cleaning``: removal steps and deduplication;
* ``reports``: grouped and whole-table totals, shares and rankings;
* ``stats``: means, percentiles, deviations and the seven-row description;
* ``customers``: spending tiers and customer-level counts;
* ``validation``: per-column counts of over-length and unreadable raw values.
"""
