"""DataFrame transformations. Those without joins or grouping also support streaming DataFrames."""
