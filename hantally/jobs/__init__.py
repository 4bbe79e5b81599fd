"""Batch jobs that write rankings, exports and incrementally updated tables."""
