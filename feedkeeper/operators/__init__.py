"""DataFrame operators: each takes and returns DataFrames and works on batch input.

The row-wise ones (shaping, classifying, filtering) also work on streams.
"""
