"""Analyses of epidemic counts per region, province and county."""
