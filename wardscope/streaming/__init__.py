"""Incremental and streaming versions of the charting and ward-movement analyses."""
