"""Operators for preparing text corpora: scoring, linking, de-duplication, tokenising.

Each module holds one operator with a general interface, and a query function
of (spark, tables folder) that applies it to a whole table. Nothing outside
this subpackage imports it.
"""
