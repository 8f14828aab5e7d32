"""Customer segments, campaigns and demand."""
