"""Plans: the daily jobs as compositions of sources, operators and functions."""
