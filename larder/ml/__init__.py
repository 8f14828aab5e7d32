"""Training sets, MLlib estimators and scoring for the predictive models."""
