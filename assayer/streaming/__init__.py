"""Structured Streaming jobs over the sales feed: a clean sales table with a quarantine, a
per-parcel latest-sale table and running per-county figures. Each restarts from its
checkpoint without losing or repeating rows."""
