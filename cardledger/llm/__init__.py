"""Preparing text corpora for language-model training: language, quality, privacy, duplicates, packing.

Every operator takes a DataFrame of documents and returns a DataFrame; each
module also has one job ``(spark, tables_dir)`` that applies it to the whole
``documents`` table.
"""
