"""Structured Streaming jobs over the payments feed and the upload log."""
