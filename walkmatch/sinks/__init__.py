"""Writers for result tables, text reports and incrementally updated tables."""
