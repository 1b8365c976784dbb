"""Analytical warehouse queries. `fact` arguments are the wide fact for the months of interest."""
