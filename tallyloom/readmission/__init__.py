"""30-day readmission prediction from hospital encounters."""
