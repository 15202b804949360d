"""Operators that prepare a document corpus for language model training.

They take DataFrames with a `text` column and, where rows need a unique key or an order, an integer
`doc_id`. Nothing else in the library depends on this package.
"""
