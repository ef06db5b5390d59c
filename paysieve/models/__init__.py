"""The seven fraud detection models and their shared utilities."""
