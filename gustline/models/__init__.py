"""Wind power models: training data, fitting, scoring and evaluation."""
