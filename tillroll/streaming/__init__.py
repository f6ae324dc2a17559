"""Structured Streaming versions of the ingest, history and refresh jobs."""
