"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and the query that applies it to
the corpus tables (``documents``, ``conversations``, ``pages``, ``embeddings``, ``labels``).
Nothing else in the library depends on this package.
"""
