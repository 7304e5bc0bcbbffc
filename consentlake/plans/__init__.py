"""Runnable jobs: each function takes a session and a landing folder, runs one
job over the whole input and returns its result as a DataFrame."""
