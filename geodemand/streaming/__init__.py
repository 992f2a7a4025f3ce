"""Structured Streaming jobs for incoming call files and the live call feed."""
