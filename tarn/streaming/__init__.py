"""Structured Streaming forms of the event operators: watermarks, keyed state and exactly-once sinks."""
