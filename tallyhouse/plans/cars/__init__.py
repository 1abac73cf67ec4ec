"""Car price analysis: exploration, feature engineering and modelling."""
