"""End-to-end jobs. Each job reads its inputs from paths given as arguments
and chains the operators; functions named after a job take
``(spark, tables_dir)`` where ``tables_dir`` holds the input Parquet tables."""
