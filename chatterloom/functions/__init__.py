"""Row-level column expressions that never shuffle and work in both batch and streaming jobs."""
