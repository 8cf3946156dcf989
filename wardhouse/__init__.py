"""A dimensional warehouse for hospital encounters, built on PySpark."""

from wardhouse.session import build_session
from wardhouse.sources.reader import Source, open_source
from wardhouse.sources.warehouse import Snapshot, Warehouse

__all__ = ["Snapshot", "Source", "Warehouse", "build_session", "open_source"]
