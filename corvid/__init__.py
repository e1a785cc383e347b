"""corvid: batch analytics jobs expressed as Spark DataFrame plans.

The package is organised by what a data team touches:

* ``corvid.functions``  column expressions (text, conversions, encryption, scoring)
* ``corvid.operators``  DataFrame-to-DataFrame building blocks (joins, aggregates, windows)
* ``corvid.sources``    file readers and writers, ORC footer audits
* ``corvid.plans``      the end-to-end jobs, each a lazy DataFrame over its input tables
* ``corvid.streaming``  the continuous variants of batch jobs

Every job returns a lazy DataFrame; nothing is collected to the driver.
"""

__version__ = "0.1.0"
