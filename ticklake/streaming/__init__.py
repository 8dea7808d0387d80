"""Structured Streaming jobs: the processor, replays, landing and live rollups."""
