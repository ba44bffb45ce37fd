"""Operators that prepare a text corpus for training a language model.

Each module defines one DataFrame operator; ``jobs`` applies them to the ``documents`` table.
Nothing else in the library depends on this package.
"""
