"""Models trained on search data: intent, conversion, volume and related terms."""
