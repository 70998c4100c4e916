"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames; nothing outside this subpackage imports it.
"""
