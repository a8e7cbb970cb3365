"""Tests for the corpus operators. All generated texts, pages and vectors are synthetic."""
