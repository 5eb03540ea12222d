"""Sources: the landed upload tables and raw Excel workbooks."""

from tillscope.sources.tables import LandedTables, read_landed

__all__ = ["LandedTables", "read_landed"]
