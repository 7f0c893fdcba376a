"""Decision tree training and inference on Spark, shared by the imputers and classifiers."""
