"""Models fitted to the election tables: prediction, geographic clustering and voter flows."""
