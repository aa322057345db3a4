"""Whole reports assembled from the operators, and the requests that drive them."""
