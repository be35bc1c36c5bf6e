"""Structured Streaming jobs over the live patient-flow event stream."""
