"""Runnable jobs: each takes a Spark session and the folder of raw exports."""
