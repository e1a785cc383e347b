"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and one function of
``(spark, root)`` that applies it to a whole table of a Parquet folder:
``sharding``, ``licenses``, ``decontamination``, ``hamming_search``, ``pii``,
``packing``, ``jaccard``, ``repeats``, ``toxicity``, ``warc``, ``collocations``,
``alignment`` and ``histogram_packing``. ``words``, ``subwords`` and ``components`` are shared by them.
"""
