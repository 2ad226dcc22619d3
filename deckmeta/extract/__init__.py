"""Extraction of tournaments and cards from tables of stored web pages.

Python only locates HTML elements and returns their raw strings. All string parsing, validation and joins
between pages are implemented as Spark expressions.
"""
