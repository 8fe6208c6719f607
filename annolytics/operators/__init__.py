"""operators of annolytics."""
