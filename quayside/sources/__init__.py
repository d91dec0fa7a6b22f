"""Readers: landing tables, CSV trees, processed runs, vendor rules, catalog."""
