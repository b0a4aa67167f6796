"""Inner-product nearest neighbour search over sharded vectors: approximate (graph index) and exact (KD-tree)."""
