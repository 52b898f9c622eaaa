"""Readers, lineage stamping, writers and run audits."""
