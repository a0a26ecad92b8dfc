"""DataFrame operators: ordering, sampling, splitting, segmentation, features, models, rules."""
