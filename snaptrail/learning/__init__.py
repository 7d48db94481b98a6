"""Advisory ML models. Their results are published separately and never modify the history."""
