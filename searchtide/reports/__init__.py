"""Search, visit and order reports that cannot be derived by summing the published tables."""
