"""Spark jobs for search analytics on a delivery marketplace."""

from searchtide.rules import Rules
from searchtide.session import build_session
from searchtide.sinks.target import Target
from searchtide.sources.tables import Sources

__all__ = ["Rules", "Sources", "Target", "build_session"]
