"""Preparing text corpora for language-model training.

Each module holds one operator over ordinary DataFrames: quality rules on repetition,
line and document near-duplicates, source mixing, sequence packing, web archives, main-text
extraction, language identification, quality scoring and exact vector search.
``queries`` applies them to the tables of a data folder.
"""
