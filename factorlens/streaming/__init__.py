"""Incremental jobs over streamed snapshot history and page fetches."""
