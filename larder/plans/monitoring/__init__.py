"""Monitoring and evaluation of production model scores."""
