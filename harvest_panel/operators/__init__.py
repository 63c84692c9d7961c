"""DataFrame operators of the panel jobs."""
