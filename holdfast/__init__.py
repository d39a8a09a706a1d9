"""Spark jobs for the facilities, residents, workers and supplies of a settlement."""
