"""Streaming jobs that run against a message log: the producer, the archiver and the live analytics.

Each job checkpoints its offsets in its own output directory and commits every micro-batch with a manifest.
A batch replayed after a crash finds its existing manifest and skips the write, so outputs contain every
message exactly once and nothing is ever overwritten.
"""
