"""DataFrame-to-DataFrame building blocks of the catalog and request jobs."""
