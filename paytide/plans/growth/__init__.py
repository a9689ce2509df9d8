"""Growth and trends of the monthly series."""
