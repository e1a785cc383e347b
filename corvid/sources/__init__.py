"""File sources and sinks.

* ``files``      CSV (header strings, inferred, declared, headerless glob), text, ORC readers;
                 lossless CSV, ORC, ``(key,count)`` text and run-tagged CSV writers
* ``tagged``     text-to-CSV conversion filed under the writing run's application id
"""
