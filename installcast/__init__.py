"""Features, models and reports for predicting app installs from ad clicks with Apache Spark."""
