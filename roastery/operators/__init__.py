"""Relational building blocks the models compose: joins, pivots, ranking,
incremental upkeep, day batches, type-2 history, checks and comparisons."""
