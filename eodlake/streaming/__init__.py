"""Structured Streaming jobs that keep the stored layers current as data lands."""
