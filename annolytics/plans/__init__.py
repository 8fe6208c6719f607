"""plans of annolytics."""
