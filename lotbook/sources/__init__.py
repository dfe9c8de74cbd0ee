"""Readers and writers: landing tables, workbooks, price files and exports."""

from lotbook.sources.tables import read_table

__all__ = ["read_table"]
