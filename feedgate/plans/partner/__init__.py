"""Evaluate, profile and publish partner deliveries, each a customer file and an event file."""
