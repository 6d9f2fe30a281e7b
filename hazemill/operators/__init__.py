"""DataFrame transformations that do not read the system clock or publish output."""
