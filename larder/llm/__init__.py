"""Corpus preparation for language model training: filtering, deduplication, mixing and storage.

Operators take DataFrames with an integer `doc_id` and a `text` column. `larder.llm.jobs` applies
each one to a directory of Parquet tables. Nothing else in the library depends on this package.
"""
