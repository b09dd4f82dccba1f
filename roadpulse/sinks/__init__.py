"""Writers: topics, partitioned files, JDBC tables and snapshots."""
