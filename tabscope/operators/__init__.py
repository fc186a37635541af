"""Distributed operators: profile statistics, correlations, rules, preparation,
evaluation, model features and training, and the profile store."""
