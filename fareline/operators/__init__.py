"""DataFrame-to-DataFrame transforms: projections, models and checks."""
