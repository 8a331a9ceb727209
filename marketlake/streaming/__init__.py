"""Structured Streaming jobs: staging, cleaning and daily revenue as raw
files arrive, with exactly-once results across stops and restarts."""
