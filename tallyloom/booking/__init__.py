"""Booking prediction for hotel searches."""
