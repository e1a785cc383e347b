"""DataFrame-to-DataFrame building blocks.

* ``joins``       keyed joins with SQL or null-matching keys
* ``aggregates``  salted counts, group counts as scalar subqueries, per-partition subtotals,
                  one-pass numeric summaries
* ``windows``     latest rows per group (ties kept or one row), newest-first numbering that
                  splits hot groups into bounded buckets
* ``quantiles``   sketched quantiles within a rank error and distributed exact quantiles
* ``ordered``     time sessions and nearest values above a row, for groups too large for one task
* ``substrings``  a table function that counts substrings over ordered rows
* ``udfs``        per-partition folds
"""
