"""Entry points: each job reads the input tables under a folder, runs, writes what it owns."""
