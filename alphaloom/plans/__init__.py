"""Query plan patterns that keep work evenly distributed across the cluster under data skew."""
