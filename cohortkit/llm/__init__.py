"""Text operators for preparing language-model training data, each with jobs of ``(spark, root)``."""
