"""Writers for bars and ticks."""
