"""Readers, decoders and sinks at the edges of the jobs."""
