"""Models for prioritizing prospects: size class, uptake, churn and buying profiles."""
