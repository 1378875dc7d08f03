"""End-to-end jobs: each takes a session and an input folder and returns a DataFrame."""
