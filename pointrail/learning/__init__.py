"""Models trained on pointer data: classifiers, templates, clusters and forecasts."""
