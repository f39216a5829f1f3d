"""Validated load configuration derived from manifests, catalogs and data dictionaries."""
