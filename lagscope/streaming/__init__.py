"""Live versions of the timing, alert, episode, lag-count and pairing jobs."""
