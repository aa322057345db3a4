"""DataFrame transforms that make up the price-check report and its checks."""
