"""DataFrame-to-DataFrame building blocks: scoring, encoding, metrics, ranking and training."""
