"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and the thin
query that applies it to the corpus tables. Nothing outside this folder
imports it.
"""
