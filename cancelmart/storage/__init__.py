"""Storage layer: Parquet tables in a warehouse folder, and shared scratch space."""

from cancelmart.storage.scratch import Scratch, materialize
from cancelmart.storage.warehouse import MissingTableError, Receipt, Table, Warehouse

__all__ = [
    "MissingTableError",
    "Receipt",
    "Scratch",
    "Table",
    "Warehouse",
    "materialize",
]
