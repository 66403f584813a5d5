"""Change detection across source loads and pipeline runs."""
