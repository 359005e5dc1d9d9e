"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``quillstream.llm.queries`` holds
ready-made jobs over a folder of tables.
"""
