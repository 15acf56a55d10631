"""Multi-step jobs built from the operators: build, refresh, daily run."""
