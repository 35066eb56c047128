"""Structured Streaming versions of the jobs: windowed counts with
watermarks, stateful pattern processors and exactly-once sinks."""
