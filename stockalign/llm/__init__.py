"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator preserves
all input rows and columns and adds its output columns, overwriting any with the same names.
Invalid UTF-8 bytes are decoded as U+FFFD.
"""
