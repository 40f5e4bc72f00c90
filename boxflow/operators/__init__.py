"""DataFrame-to-DataFrame operators over export rows and stored events."""
