"""Classification of medical scans stored in one directory per class."""
