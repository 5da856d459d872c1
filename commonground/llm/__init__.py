"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface, and a job
``(spark, data_dir) -> DataFrame`` that applies it to the corpus tables.
Documents need an id and a text; every other column is optional and ignored
unless an operator names it. Nothing outside this package imports it.
"""
