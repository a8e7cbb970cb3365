"""Search term analyses: demand, volume buckets, refinement, reformulation and spelling."""
