"""DataFrame-in, DataFrame-out operators over order lines and the star schema."""
