"""Analyses beyond the standard reports: results, comparisons, careers, networks and sketches."""
