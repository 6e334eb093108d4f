"""DataFrame transformations on ratings and vectors that do not require a fitted model."""
