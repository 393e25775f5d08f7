"""Machine learning models that infer registry values that exact matching cannot resolve."""
