"""Multi-step jobs that write: loads, staging, the warehouse refresh, exports,
snapshots, incremental refreshes and the dashboard tables."""
