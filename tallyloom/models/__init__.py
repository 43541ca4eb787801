"""Classifiers, feature selection and tuning."""
