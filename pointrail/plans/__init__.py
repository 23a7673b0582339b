"""Query plan helpers that keep partitions balanced under key skew."""
