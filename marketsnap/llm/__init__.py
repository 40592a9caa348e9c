"""Preparation of training text for language models: filtering, duplicates, tokens.

Each module holds one operation on a table of documents (or pages) as Spark jobs.  Nothing
else in the library imports this package.
"""
