"""Preparation of text corpora for language-model training.

Each module holds one operator with a general DataFrame interface, and a runnable query of
``(spark, root)`` that applies it to a whole table of ``root``. The modules share
:mod:`storelens.llm.text_arrays`, which cuts the texts of an Arrow batch into hashed words,
and :mod:`storelens.llm.rows`, which identifies and carries rows whatever their columns.
"""
