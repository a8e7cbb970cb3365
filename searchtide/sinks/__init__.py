"""Atomic table publishing, so that readers never see a partial write."""
