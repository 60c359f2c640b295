"""Column-level building blocks: times, tick checks, projections and the bar aggregates."""
