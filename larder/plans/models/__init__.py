"""Training, persistence and scoring of the predictive models."""
