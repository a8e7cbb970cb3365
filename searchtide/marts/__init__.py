"""Shared base datasets and transformations for the three published tables."""
