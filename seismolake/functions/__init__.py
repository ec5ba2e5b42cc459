"""Column expressions shared by the jobs: UTC time keys, payload formats, JSON and XML helpers."""
