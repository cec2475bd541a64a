"""Structured Streaming jobs that keep the fact and its rollups current from the
header and line change feeds."""
