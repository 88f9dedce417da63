"""Pipelines composed from the operators, ready-made jobs and their reference SQL."""
