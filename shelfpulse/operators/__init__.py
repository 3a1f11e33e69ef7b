"""DataFrame-to-DataFrame transformations. They write no output and do not depend on the current time."""
