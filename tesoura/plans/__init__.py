"""End-to-end jobs and the entry points that run them over a folder of input tables."""
