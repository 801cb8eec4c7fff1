"""Tarnhouse: a bronze, silver and gold lakehouse built from plain PySpark jobs."""

from tarnhouse.tables.keyed import KeyedTable
from tarnhouse.tables.lakehouse import Lakehouse
from tarnhouse.tables.table import Table

__all__ = ["KeyedTable", "Lakehouse", "Table"]
__version__ = "0.1.0"
