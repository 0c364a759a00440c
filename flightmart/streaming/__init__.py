"""Structured Streaming jobs for the booking and change feeds."""
