"""Ready-made jobs of (spark, data_dir) that load the tables and run one analysis."""
