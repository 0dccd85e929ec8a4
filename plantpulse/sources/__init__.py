"""Where data comes from and goes to: topics (Kafka or an archive of records), the curated
Parquet table, and named tables in a folder."""
