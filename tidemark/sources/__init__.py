"""Table locations, atomic writes and landed files."""

from tidemark.sources.warehouse import Warehouse, path_exists

__all__ = ["Warehouse", "path_exists"]
