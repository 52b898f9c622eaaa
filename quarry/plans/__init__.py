"""The four workloads composed from the generic operators: flights, loyalty customers,
retail and taxi. Functions here take and return DataFrames; ``quarry.jobs`` binds them to
a folder of Parquet tables."""
