"""sources of annolytics."""
