"""DataFrame-to-DataFrame operators: merge, keys, dedup, replay, diff, views and checks."""
