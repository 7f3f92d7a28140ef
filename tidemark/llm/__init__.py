"""Preparation of text corpora for training language models.

Operators take DataFrames and return DataFrames; :mod:`tidemark.llm.queries`
applies each of them to the stored ``documents``, ``embeddings`` and ``labels``
tables with production parameters. Nothing outside this package depends on it.
"""
