"""Spark jobs for a film catalogue, a fleet of sensors and a site's visit log."""

__version__ = "0.1.0"
