"""Build, store, serve and audit machine-learning features with Apache Spark."""
