"""DataFrame transformations for each stage of the prospect table pipeline."""
