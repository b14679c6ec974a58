"""Readers that turn tables, archives, GeoJSON text and raster files into DataFrames."""
