"""Jobs that publish and refresh tables."""
