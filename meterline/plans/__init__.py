"""The jobs. Each public ``run_*`` function takes a SparkSession and the folder holding the tables."""
