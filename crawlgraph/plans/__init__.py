"""Runnable jobs and builds: per-query jobs, versioned stage tables, exactly-once
archive intake and the staged collection build."""
