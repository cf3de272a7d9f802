"""Proportional-hazards models of time to fire: fitting, scoring and evaluation."""
