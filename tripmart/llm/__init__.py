"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface (a DataFrame or column in,
a DataFrame or column out) and one ready-made job taking ``(spark, source_dir)``
that applies it to a whole table. Operators select the columns they need first, so
further columns of the input, whatever their names, never disturb them.
"""
