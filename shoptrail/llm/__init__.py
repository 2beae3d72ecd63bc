"""Preparation of language-model training text: filters, deduplication and encoding.

Each module holds one operator over DataFrames of documents, pages or
conversations, and the query that applies it to a folder of tables.  Nothing
else in the library depends on this package.
"""
