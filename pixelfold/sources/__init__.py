"""I/O for directory trees, compacted copies, exports, networks and versioned tables."""
