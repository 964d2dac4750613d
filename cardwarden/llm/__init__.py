"""Prepare text corpora for training language models: extract, archive, score, filter, deduplicate and mix them.

Documents are DataFrames with ``doc_id`` and ``text``. An operator that adds columns replaces input columns of the same
names and passes all others through. Nothing else in cardwarden depends on this package.
"""
