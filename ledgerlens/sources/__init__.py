"""Sources: table readers, multi-table scans, date-partitioned layouts, the
index catalog and validated ingest."""
