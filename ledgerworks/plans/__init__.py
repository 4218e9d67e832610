"""Pipelines users run, composed from the operators."""
