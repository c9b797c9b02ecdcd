"""Requests to the site's visit counter."""
