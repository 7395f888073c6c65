"""Workforce reports, implemented as DataFrame transformations that process all organisations at once."""
