"""Operators that prepare large text collections for language-model training.

Every operator takes a DataFrame of documents (an id and a text column), selects
just those columns, and returns a new DataFrame; further columns of the input,
whatever their names, never take part.
"""
