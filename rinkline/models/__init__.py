"""Goal-probability models: feature preparation, training, selection, persistence, serving and explainability."""
