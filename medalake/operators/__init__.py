"""Generic DataFrame transformations, independent of the athlete domain."""
