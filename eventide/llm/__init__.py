"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a folder. Operators read only the columns they are told to,
so further columns of the input never clash with their own.
"""
