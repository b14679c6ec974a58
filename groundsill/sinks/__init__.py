"""Writers for tile folders, bundles, GeoJSON and tables that are committed in batches."""
