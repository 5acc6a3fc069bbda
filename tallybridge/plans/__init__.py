"""Query plan building blocks that keep partitions balanced under heavy key skew."""
