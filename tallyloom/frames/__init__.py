"""Preprocessing of captured game frames."""
