"""Retail ELT: raw copies with lineage, typed staging, enrichment, marts, data tests and
reconciliation."""
