"""DataFrame transformations. Inputs are batch DataFrames unless documented otherwise."""
