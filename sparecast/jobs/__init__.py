"""Batch entry points that run a plan, store its result and report on their input."""
