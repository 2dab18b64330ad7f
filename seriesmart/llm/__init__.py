"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with its own parameters; ``queries`` applies the operators to
the ``documents``, ``labels`` and ``embeddings`` tables of a folder. Operators take the names of
the columns they read, ignore all others, and treat a null text as an empty one.
"""
