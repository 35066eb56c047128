"""Preparation of text corpora for language-model training: one module per operator.

Nothing outside this package imports it.  Every operator takes a DataFrame and
returns one; the ``(spark, data_dir)`` functions at the end of each module run
it over the landed tables.
"""
