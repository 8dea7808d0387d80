"""Preparation of text and vector tables for training language models.

Each module is one operator over DataFrames; ``queries`` applies them to whole tables.
Nothing else in the library imports this package.
"""
