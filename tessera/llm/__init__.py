"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface;
``tessera.llm.corpus`` has ready-made runs over a folder of corpus tables.
"""
