"""Continuous stages over topics, with checkpoints and end-of-input flushing."""
