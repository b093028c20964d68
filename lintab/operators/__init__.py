"""DataFrame-to-DataFrame building blocks: cleaning, dictionaries, ranking, splits, vectors, models, metrics."""
