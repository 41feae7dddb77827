"""Operators that prepare text collections for training language models.

Each module holds one operator over any DataFrame with an id and a text column;
``queries`` applies them to the ``documents`` table of a folder.
"""
