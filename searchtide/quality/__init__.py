"""Data quality checks for the sources and the reporting tables derived from them."""
