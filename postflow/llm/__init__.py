"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and the query that applies it
to a folder's tables: exact and near copies, main text of web pages, quality
rules, personal data, languages, token counts, token files, packing of
documents into training sequences, ranked search, and codes and search for vectors.
"""
