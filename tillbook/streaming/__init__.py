"""Structured Streaming jobs for the bronze, silver and gold layers.

Each job stores its checkpoints next to its tables, so it can be stopped and restarted at any time.
Results do not depend on micro-batch boundaries.
"""
