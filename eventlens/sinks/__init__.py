"""Writers for the job outputs: relational tables, key-value stores, search indexes, files, topics."""
