"""DataFrame operators: extraction, refinement, checks, tags, ordering, incremental merges."""
