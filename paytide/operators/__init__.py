"""DataFrame transformations. Operators take and return DataFrames and do not publish any output."""
