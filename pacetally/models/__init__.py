"""Models fitted to gameplay and fitness data."""
