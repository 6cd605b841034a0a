"""Restartable jobs that validate, write and update tables."""
