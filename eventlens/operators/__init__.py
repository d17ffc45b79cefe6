"""DataFrame operators of the event jobs."""
