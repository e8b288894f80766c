"""Birth statistics, computed from the current birth records."""
