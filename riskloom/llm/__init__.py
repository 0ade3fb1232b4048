"""Operators that turn a crawl into training text for language models.

Extraction, deduplication, filtering, sharding and tokenisation of document
tables. Each module is one operator on DataFrames; ``queries`` applies them to
a folder of tables, and ``corpus_pipeline.py`` at the repository top chains
five of them. Nothing else in the library imports this package.
"""
