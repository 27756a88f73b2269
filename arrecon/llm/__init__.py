"""Preparing text for language-model training: filters, near-duplicates, mixing, packing, search.

Each module holds one operator: a function from DataFrames to a DataFrame.  ``jobs`` applies them
to a folder of tables with production settings.
"""
