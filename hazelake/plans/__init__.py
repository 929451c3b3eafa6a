"""Datasets composed from the operators: the model views, the stored
warehouse, reports, dashboard datasets, quality checks and file catalogs."""
