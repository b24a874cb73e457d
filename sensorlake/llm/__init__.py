"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents; ``jobs`` applies
them to the tables of a data folder.  The operators name their columns as
arguments, read no others, and work on whole texts: a null text counts as an
empty one.
"""
