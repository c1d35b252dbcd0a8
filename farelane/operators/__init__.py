"""DataFrame-to-DataFrame operators over trip tables."""
