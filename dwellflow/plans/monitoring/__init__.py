"""Health reports on crawls, scheduler runs, micro-batches and the message log."""
