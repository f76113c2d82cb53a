"""Spatial weather analysis: neighbouring cities, gridded maps, rain areas and rain systems."""
