"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to whole tables and returns flat result rows.
"""
