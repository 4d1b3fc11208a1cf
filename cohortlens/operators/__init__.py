"""DataFrame-to-DataFrame operators: features, ordering, quality, preparation,
models, evaluation and the artifact-store comparison."""
