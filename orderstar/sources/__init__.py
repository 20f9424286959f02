"""Reading exports (Parquet, CSV, file listings) and storing tables."""
