"""Trip estimator that builds quotes, what-if curves and destination rankings from requests."""
