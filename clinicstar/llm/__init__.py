"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a DataFrame interface; ``jobs`` has one
entry point per operator over a folder of tables.
"""
