"""Preparing text collections for language-model training.

Each module holds one operator, as functions from DataFrame to DataFrame, and
the query that applies it to a ``documents`` table.  Nothing else in the
library imports this package.
"""
