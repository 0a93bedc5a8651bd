"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its general interface; ``queries`` applies
them, with production parameters, to the ``documents`` table of a data folder.
"""
