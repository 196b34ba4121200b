"""DataFrame operators for profiling, splitting, transformation, evaluation and selection."""
