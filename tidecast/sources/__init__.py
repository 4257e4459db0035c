"""Reading and writing tables: delimited files, run snapshots and catalog tables."""
