"""Jobs that write: staging snapshots, mart builds, resumable rebuilds and
incremental merges."""
