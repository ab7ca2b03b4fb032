"""DataFrame operators: registry, request log, features, models, metrics, checks and monitoring."""
