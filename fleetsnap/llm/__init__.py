"""Operators that prepare text collections for language-model training.

Each module holds one operator with a general interface, and a thin query that
applies it to the whole stored table with production parameters.
"""
