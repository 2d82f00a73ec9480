"""Sources: typed DataFrames from tables, listings, manifests and files."""
