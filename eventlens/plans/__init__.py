"""Named jobs: each reads the raw tables of a data folder and returns its result DataFrame."""
