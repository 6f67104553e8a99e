"""Jobs over concrete tables: each function takes a session and a folder of Parquet tables."""
