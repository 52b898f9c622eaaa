"""quarry: Spark-native operators for turning raw tables into checked analytical data.

The library is organised by what each layer does:

* ``quarry.functions`` - column expressions (parsing, normalising, calendars, rounding);
* ``quarry.operators`` - generic ``DataFrame -> DataFrame`` operators (profiling, cleaning,
  timelines, dimensions, reports, checks, windows, models);
* ``quarry.sources`` - readers, lineage, writers and run audits;
* ``quarry.plans`` - the four workloads (flights, loyalty customers, retail, taxi) composed
  from the operators;
* ``quarry.jobs`` - one function per named job, taking ``(spark, data_dir)``;
* ``quarry.streaming`` - incremental loading of landing folders with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "jobs", "streaming"]
