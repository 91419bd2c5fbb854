"""DataFrame operators: conform, profile, normalize, merge, integrity, requests."""
