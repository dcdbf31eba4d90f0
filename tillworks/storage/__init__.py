"""Named datasets of keyed Parquet tables, and scratch space, on the cluster's shared storage."""
