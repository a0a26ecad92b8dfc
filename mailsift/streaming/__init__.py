"""Structured Streaming jobs over arriving inbox mail and streamed training mail."""
