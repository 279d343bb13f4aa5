"""Preparing text collections for model training.

Each module holds one operator: a function from a documents table (``doc_id``, ``text``
and any other columns) to a table of decisions or measures. ``queries`` applies each
operator to the tables of a data folder.
"""
