"""Source table readers."""
