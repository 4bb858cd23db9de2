"""Text operations of a training-data pipeline: tokens, classifiers, duplicates, licences and vector search."""
