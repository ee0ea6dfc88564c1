"""Named jobs: each reads the article tables of a data folder and returns
the DataFrame of one analysis."""
