"""Analysis logic, implemented as DataFrame-to-DataFrame transformations."""
