"""Join, partitioning and lineage helpers shared by the operators."""
