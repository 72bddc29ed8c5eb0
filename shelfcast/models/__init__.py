"""The global boosted-tree model, its registry, and the per-series seasonal baseline."""
