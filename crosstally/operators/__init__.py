"""DataFrame-to-DataFrame transformations. They do not handle file paths or publish output."""
