"""Loyalty customers: cleaning, before-and-after indicators, pivots and summaries."""
