"""DataFrame-to-DataFrame steps: quotes, wide tables, series, metrics, classifiers."""
