"""Analyses of trending videos. Functions accept video rows from any number of countries."""
