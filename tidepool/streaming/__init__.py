"""Structured Streaming forms of the jobs: file-stream sources, stateful processors, sinks."""
