"""Operators that prepare text and vectors for training language models.

Each module is one operator with its own docstring on method, inputs and edge cases.
``queries`` applies every operator to the tables under a folder.
"""
