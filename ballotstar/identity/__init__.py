"""Entity resolution for people, and clustering of municipalities into comparable areas."""
