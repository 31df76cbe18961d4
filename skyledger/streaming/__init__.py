"""Structured Streaming versions of the jobs: rankings and counts kept
current as delivered files land in an input folder."""
