"""Training data, feature selection, classifiers, saved models and scoring."""
