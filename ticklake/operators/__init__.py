"""DataFrame-to-DataFrame operators; batch and streaming share them."""
