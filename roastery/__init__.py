"""roastery: a PySpark warehouse for a web shop.

Raw operational tables and a clickstream go in; cleaned staging views, a star
schema of dimensions and facts, incremental upkeep, type-2 history and data
checks come out.  Every transform is a DataFrame function that Catalyst plans;
writes happen only at the edges (``roastery.sources.storage``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
