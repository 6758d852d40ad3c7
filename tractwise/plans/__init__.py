"""Obesity study jobs that chain operators and save the results."""
