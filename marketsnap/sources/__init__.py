"""Sources: raw histories, landed responses, and the executor-side feed fetcher."""

from marketsnap.sources.tables import RawTables, read_payloads, read_table, with_day

__all__ = ["RawTables", "read_payloads", "read_table", "with_day"]
