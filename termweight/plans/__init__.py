"""End-to-end jobs: each takes a session and a tables folder, returns a DataFrame."""
