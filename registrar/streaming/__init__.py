"""The feed jobs as Structured Streaming queries that survive stops and restarts."""
