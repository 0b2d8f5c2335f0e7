"""Named jobs over a folder of capture tables."""
