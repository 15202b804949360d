"""Reports over the line tables, implemented as DataFrame transformations."""
