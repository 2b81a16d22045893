"""Readers and writers: landed tables, the partitioned raw table, CSV export and JDBC."""
