"""Small Python and NumPy helpers that run on executors, for operations with no built-in Spark function."""
