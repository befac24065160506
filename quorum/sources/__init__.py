"""Reading forum tables under their declared schemas, and the snapshot store."""

from quorum.sources.tables import read_table, read_tables, stream_table
from quorum.sources.store import SnapshotStore

__all__ = ["read_table", "read_tables", "stream_table", "SnapshotStore"]
