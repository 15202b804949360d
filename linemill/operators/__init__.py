"""General-purpose, skew-resistant DataFrame operators. None sends a hot key to a single task."""
