"""Operators that prepare text for training language models.

Each module holds one operator as functions on DataFrames; ``queries`` applies them to the
tables of an export folder. Nothing outside this subpackage imports it.
"""
