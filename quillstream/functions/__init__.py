"""Column-level functions. Every function takes and returns ``Column`` objects, so it
runs inside Spark's generated code and serves batch and streaming plans alike."""
