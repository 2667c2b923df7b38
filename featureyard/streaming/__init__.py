"""Streaming jobs that incrementally ingest new files into a workspace and resume from checkpoints on restart."""
