"""Writers for published datasets and incrementally updated tables."""
