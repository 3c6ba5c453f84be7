"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies
them to a folder of source tables.
"""
