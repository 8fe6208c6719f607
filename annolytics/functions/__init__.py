"""functions of annolytics."""
