"""Query plans: normalisation of raw inputs and the analytics over the catalog tables."""
