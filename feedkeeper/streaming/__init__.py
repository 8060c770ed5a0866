"""Structured Streaming jobs: follow a feed, write trackers, mirrors and delivery sinks."""
