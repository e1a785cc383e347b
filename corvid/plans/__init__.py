"""End-to-end jobs. Each takes DataFrames (or a folder of tables) and returns a lazy DataFrame.

Modules and their main jobs (each also has ``<name>_job(spark, root)`` over a table folder):

* ``engagement``  course engagement ranking, chapter counts and lists, viewer progress, points
* ``snapshots``   latest rows and totals, one newest row per region, row numbers, describe,
                  counts and sums by date, quantiles, sorted and top-k listings
* ``text``        word count and corpus metrics, keyword ranking, token splits, tweet fields
* ``logs``        log levels and dates: counts, salted counts, group sizes, extract; event table
* ``sequences``   character, symbol and k-mer counts of sequence files
* ``records``     cell-id and compact-time conversion of network records
* ``contacts``    phone encryption, CSV/ORC conversion, name profiles, age derivations, callbacks
* ``relational``  visit counts joined to users, catalog pairing, numeric summaries
* ``activity``    viewing sessions, viewer retention, view calendars and nested-map updates
* ``tweets``      tweet import from CSV files
* ``profiles``    JSON profile parsing, age filters and schema inference
"""
