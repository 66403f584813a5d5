"""Network planning: fibre coverage, take-up and expansion."""
