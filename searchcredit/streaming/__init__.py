"""Structured Streaming versions of the stages that can be kept current as exports arrive."""
