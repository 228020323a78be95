"""DataFrame-to-DataFrame operators of the panel, training and serving flows."""
