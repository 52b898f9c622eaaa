"""Generic ``DataFrame -> DataFrame`` operators. Column names, mappings, thresholds and labels
are parameters; the workloads in ``quarry.plans`` bind them."""
