"""Machine learning models that help refine rule-based decisions."""
