"""Streaming jobs. Each keeps a checkpoint and can run continuously or process a backlog and stop."""
