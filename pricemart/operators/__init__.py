"""DataFrame-to-DataFrame transforms of the price-index model."""
