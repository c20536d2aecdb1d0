"""Jobs that maintain Parquet tables: append, merge, history, compaction, clustering, retention."""
