"""Credit risk jobs built from the operators and models."""
