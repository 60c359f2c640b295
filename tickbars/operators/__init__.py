"""DataFrame -> DataFrame steps: bars, roll-ups, validation guards and keyed merges."""
