"""Update stored tables incrementally as new rows arrive, without a full rebuild."""
