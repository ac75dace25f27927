"""Training, prediction and evaluation for rating models."""
