"""Transform validated records into report-ready calls."""
