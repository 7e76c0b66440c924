"""Planning: usage patterns, replenishment, vendor performance and warehouse operations."""
