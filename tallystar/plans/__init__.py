"""The warehouse store, whole loads, and one job per question."""
