"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame interface and the query that
applies it to a whole table. Operators select the columns they need by name,
so other columns of the input, whatever they are called, cannot clash.
"""
