"""Operators that prepare large text collections for language-model training.

Each module holds one operator: a general function on DataFrames, and a thin
function taking (spark, root) that applies it to the whole ``documents`` or
``pages`` table under ``root``.
"""
