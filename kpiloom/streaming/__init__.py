"""Structured Streaming jobs that keep KPI tables current as fact rows arrive."""
