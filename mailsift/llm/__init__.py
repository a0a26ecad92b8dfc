"""Preparing text for language-model training: filters, near duplicates, packing, archives.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.  Nothing outside this package imports it.
"""
