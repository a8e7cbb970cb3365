"""Reusable SQL expressions shared by the jobs."""
