"""One function per named job. Each takes ``(spark, data_dir)``, reads the Parquet tables it
needs from ``data_dir`` and returns the result DataFrame without running it."""
